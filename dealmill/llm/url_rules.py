"""Allow or block URLs by host and path rules, using only built-in Spark expressions.

Each URL is expanded into *expressions*: every host suffix concatenated with every path prefix that a rule could match.
These are equi-joined to the rules on the first four bytes of their SHA-256, which scales to any number of rules.
Candidate matches are then verified against the full digests.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    explode,
    inline,
    isnotnull,
    left,
    lit,
    regexp_extract,
    replace,
    sha2,
    struct,
    substring,
    translate,
    unhex,
    when,
)

from dealmill.llm.columns import temp_column_names
from dealmill.operators.joins import skew_join
from dealmill.operators.rows import single_row_df

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_RULES = "array<struct<host:string,path:string,verdict:string>>"


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a DataFrame from a short list of (``host``, ``path``, ``verdict``) tuples."""
    rule_array = array(*[struct(*map(lit, rule)) for rule in rules])
    return single_row_df(spark, inline(rule_array.cast(_RULES)))


def apply_url_rules(
    rows: DataFrame, rules: DataFrame, default: str = ALLOW, url_column: str = "url"
) -> DataFrame:
    """Add the ``host`` and ``path`` of each row's URL, the best matching ``rule``, and the ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z lowercased, and the path from
    there to ``?``, ``#`` or the end. ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. Its name is its host and path concatenated. The longest match
    takes precedence, with ties broken by longer host and then in favour of blocking. Unmatched URLs get ``default``.

    A URL that is null or lacks ``://`` has an empty host and path, and long URLs are not truncated. Duplicate rows are
    preserved, and existing columns with the output names are replaced. A rule without a host or a verdict is ignored,
    and one without a path matches every path. Empty input gives empty output.
    """
    host, path, best_match = temp_column_names(rows, "host", "path", "winner")
    parts = [
        coalesce(regexp_extract(url_column, _HOST_AND_PATH, group), lit(""))
        for group in (1, 2)
    ]
    parsed = rows.withColumns({host: _lower_ascii(parts[0]), path: parts[1]})

    rules = _hash_rules(rules)
    expressions = _url_expressions(
        parsed.select(host, path).toDF("host", "path"), rules
    )
    # Express equality as a range predicate so that Spark does not add the full digests to the join key.
    digests_equal = col("digest").between(col("rule_digest"), col("rule_digest"))
    matches = expressions.join(rules, "prefix").where(digests_equal)
    best_matches = (
        matches.groupBy("host", "path")
        .agg(F.max("precedence"))
        .toDF(host, path, best_match)
    )

    joined = skew_join(parsed, best_matches, [host, path], "left")
    verdict = coalesce(col(best_match)["verdict"], lit(default))
    output_columns = {
        "host": col(host),
        "path": col(path),
        "rule": col(best_match)["rule"],
        "verdict": verdict,
    }
    return joined.withColumns(output_columns).drop(host, path, best_match)


def _hash_rules(rules: DataFrame) -> DataFrame:
    """Return each valid rule's ``prefix``, ``rule_digest``, shape, and a ``precedence`` struct containing its name."""
    host, path = col("host"), col("path")
    rules = rules.select(
        _lower_ascii(host).alias("host"),
        coalesce(path, lit("")).alias("path"),
        "verdict",
    )
    name = concat(host, path)
    precedence = struct(
        F.length(name),
        F.length(host),
        col("verdict") == BLOCK,
        name.alias("rule"),
        "verdict",
    )
    is_valid = (
        (host != "") & isnotnull("verdict") & ((path == "") | path.startswith("/"))
    )
    return rules.where(is_valid).select(
        _prefix(sha2(name, 256)).alias("prefix"),
        unhex(sha2(name, 256)).alias("rule_digest"),
        precedence.alias("precedence"),
        _label_count(host).alias("labels"),
        F.length(path).alias("path_length"),
        path.endswith("/").alias("is_folder"),
    )


def _url_expressions(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Expand each ``host`` and ``path`` into expressions and return their hash ``prefix`` and ``digest``.

    Only shapes (host label counts and path lengths) that occur in the rules are generated, so a URL with thousands of
    labels or folders costs no more than any other. The collected sets hold distinct lengths, so their size is bounded
    by the length of the longest rule.
    """
    host = col("host")
    path = col("path")
    length = col("path_length")
    shapes = [
        col("labels"),
        when(col("is_folder"), length),
        when(~col("is_folder"), length),
    ]
    distinct_shapes = rules.agg(*map(collect_set, shapes)).first()
    label_counts, folder_lengths, other_lengths = (
        lit(values).cast("array<int>") for values in distinct_shapes
    )
    lengths = array_union(
        F.filter(folder_lengths, lambda end: substring(path, end, 1) == "/"),
        F.filter(other_lengths, lambda end: end <= F.length(path)),
    )
    expression = concat(
        call_function("substring_index", host, lit("."), -col("labels")),
        left(path, length),
    )
    return (
        urls.withColumn("labels", explode(label_counts))
        .where(col("labels") <= _label_count(host))
        .withColumn("path_length", explode(lengths))
        .withColumn("hex", sha2(expression, 256))
        .select(
            "host",
            "path",
            _prefix(col("hex")).alias("prefix"),
            unhex("hex").alias("digest"),
        )
    )


def _prefix(hex_digest: Column) -> Column:
    return conv(left(hex_digest, lit(8)), 16, 10).cast("long")


def _label_count(host: Column) -> Column:
    return F.length(host) - F.length(replace(host, lit("."))) + 1


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)

"""Extract product facts, such as width or material, from features and specs in prose or malformed HTML or JSON.

Label markup is first normalised to one ``label: value`` pair per line. The text is then split into statements at
sentence boundaries and at the start of each label. A statement yields one fact for its label-value pair, plus one per
phrase match. Labels and values have no length limit. All parsing uses regular expressions that run in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get_json_object,
    inline_outer,
    isnotnull,
    lit,
    lower,
    named_struct,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    trim,
    when,
)

from dealmill.functions.text import blank_to_null, plain_text
from dealmill.operators.rows import explode_with_position
from dealmill.sources.tables import open_tables

# Maps each unit regex to its (standard unit, conversion factor).
UNIT_CONVERSIONS = {
    "mm|millimet(?:er|re)s?": ("cm", 0.1),
    "cm|centimet(?:er|re)s?": ("cm", 1.0),
    "m|met(?:er|re)s?": ("cm", 100.0),
    'in|inch(?:es)?|"': ("cm", 2.54),
    "ft|feet|foot": ("cm", 30.48),
    "g|grams?": ("kg", 0.001),
    "kg|kilograms?": ("kg", 1.0),
    "oz|ounces?": ("kg", 0.028349523125),
    "lbs?|pounds?": ("kg", 0.45359237),
    "ml": ("l", 0.001),
    "l|lit(?:er|re)s?": ("l", 1.0),
    "w|watts?": ("W", 1.0),
    "kw": ("W", 1000.0),
    "v|volts?": ("V", 1.0),
    "months?": ("month", 1.0),
    "years?": ("month", 12.0),
}

_NUMBER = r"\d++(?:,\d\d\d)*+(?:\.\d+)?"
_UNIT = rf"(?:{'|'.join(UNIT_CONVERSIONS)})(?![\p{{L}}\d])"
_QUANTITY = rf"(?<![\w.]){_NUMBER}[ -]?{_UNIT}"

# Filler words are skipped before a material name; stop words terminate it.
_FILLER_WORDS = r"an?|the|\d+%|(?:high|top)[ -](?:quality|grade)|quality|premium|finest|durable|sturdy|genuine|real|pure"
_STOP_WORDS = "and|or|but|with|without|for|in|on|at|to|by|from|as|so|that|which|this|these|it|is|are|has|have"
_MATERIAL_WORD = rf"(?!(?:{_STOP_WORDS})\b)\p{{L}}[\p{{L}}-]*+"

# (label, regex) pairs for facts written in prose without a colon. The capture group holds the value.
PHRASE_PATTERNS = [
    ("width", rf"\bwidth (?:of |is )?({_QUANTITY})"),
    ("width", rf"({_QUANTITY}) wide\b"),
    ("height", rf"\bheight (?:of |is )?({_QUANTITY})"),
    ("height", rf"({_QUANTITY}) (?:high|tall)\b"),
    ("depth", rf"\bdepth (?:of |is )?({_QUANTITY})"),
    ("depth", rf"({_QUANTITY}) deep\b"),
    ("length", rf"\blength (?:of |is )?({_QUANTITY})"),
    ("length", rf"({_QUANTITY}) long\b"),
    ("weight", rf"\bweigh[ts] (?:of |is |only )?({_QUANTITY})"),
    ("capacity", rf"\b(?:capacity|holds) (?:of |is )?({_QUANTITY})"),
    ("power", rf"(?<![\w.])({_NUMBER}[ -]?(?:watts?|kw))\b"),
    ("voltage", rf"(?<![\w.])({_NUMBER}[ -]?volts?)\b"),
    (
        "warranty",
        rf"(?<![\w.])({_NUMBER}[ -](?:year|month)s?) (?:limited )?(?:cover|warranty|guarantee)\b",
    ),
    ("model", r"\bmodel (?:no\.? |number )?([\p{L}-]*+\d[\p{L}\d-]*)"),
    (
        "material",
        rf"\bmade (?:of|from) (?:(?:{_FILLER_WORDS}),? )*+({_MATERIAL_WORD}(?: {_MATERIAL_WORD})*+)",
    ),
]

_QUOTED_PAIR = r"""["']([^"'{}\[\]\n]++)["']\s*:\s*(?:"((?:[^"\\]++|\\.)*+)"|'([^']*+)'|(-?\d[\d.]*|true|false))"""
_LABEL_WORD = r"[\p{L}\d_/()-]"
_COLON = r":(?!//|(?<=\d:)\d)"
_LABEL = rf"\p{{L}}[{_LABEL_WORD} ]*+(?={_COLON})"
_CAPITALISED_LABEL = rf"\p{{Lu}}{_LABEL_WORD}*+(?: \p{{Ll}}{_LABEL_WORD}*+)*+"
_KNOWN_LABEL = "|".join(
    dict.fromkeys(
        [*(label for label, _ in PHRASE_PATTERNS), "colou?r", "size", "finish", "brand"]
    )
)

# (regex, replacement) pairs that normalise HTML labels. Bold text without a colon may just be emphasis, so it only
# counts as a label if it matches a known label or is followed by a digit or an uppercase letter.
_HTML_LABEL_REPLACEMENTS = [
    (r"(?i)<(th|dt)\b[^<>]*>([^<>:]++):?\s*</\1>\s*:?", "\n$2: "),
    (
        r"(?i)<(b|strong)\b[^<>]*>([^<>:]++)(?::\s*</\1>|</\1>\s*:|</\1>(?=\s*+(?-i:[\d\p{Lu}])))",
        "\n$2: ",
    ),
    (rf"(?i)<(b|strong)\b[^<>]*>\s*({_KNOWN_LABEL})\s*</\1>", "\n$2: "),
    (r"(?i)<tr\b[^<>]*>\s*<td\b[^<>]*>([^<>:]++):?\s*(?:</td>)?\s*(?=<td)", "\n$1: "),
    (rf"(?<=>)\s*+(?=<\w[^<>]*+>\s*+{_LABEL})", "\n"),
]
# Statement boundaries, from most to least reliable: the end of a sentence, a comma before a label, a quantity
# before a capitalised label, the last capitalised word before a second colon, and the last word before a second
# colon.
_STATEMENT_DELIMITERS = [
    r"()(?:[;|•]|(?<![Nn]o)[.!?](?:\s|\z))",
    rf"(), *+(?=\p{{Lu}}|[^\p{{Lu}},:\n]++:)(?={_LABEL})",
    rf"({_COLON} *+(?i:{_QUANTITY})) ++(?=\p{{Lu}})(?={_LABEL})",
    rf"({_COLON}(?=[^:\n]++{_COLON})[^:\n]*[^\s:]) ++(?={_CAPITALISED_LABEL} ?{_COLON})",
    rf"({_COLON}[^:\n]*[^\s:]) ++(?=\p{{L}}{_LABEL_WORD}*+ ?{_COLON})",
]
_LABEL_VALUE_PAIR = rf"\A({_LABEL}): ?(\S.*)\z"


def spec_attribute_extraction(spark: SparkSession, source: str) -> DataFrame:
    """Extract facts from each item's features and specs, adding numeric amounts in standard units for quantities."""
    items = open_tables(spark, source)["catalog_items"].withColumnRenamed(
        "id", "id_items"
    )
    return extract_facts(
        items.unpivot("id_items", ["features", "specs"], "found_in", "text").dropna()
    )


def extract_facts(df: DataFrame) -> DataFrame:
    """Explode the ``text`` column into one row per distinct fact, with ``label``, ``value``, ``amount`` and ``unit``."""
    passthrough_columns = [name for name in df.columns if name != "text"]
    statements = explode_with_position(
        df, passthrough_columns, _split_statements(col("text")), "position", "statement"
    )
    statements = statements.withColumn(
        "statement", trim(regexp_replace("statement", r"[\s\xA0]+", " "))
    )
    facts = (
        statements.select(
            *passthrough_columns, inline_outer(_parse_facts(col("statement")))
        )
        .where("value != ''")
        .distinct()
    )

    # A bare number may have its unit in the label, as in weight_kg or watts.
    quantity_pattern = rf"(?i)\A({_NUMBER})[ -]?({_UNIT})?\z"
    number = replace(regexp_extract("value", quantity_pattern, 1), lit(",")).try_cast(
        "double"
    )
    label_unit = regexp_extract("label", rf"(?:\A(?=...)|[_ (])({_UNIT})\)?\z", 1)
    raw_unit = coalesce(
        blank_to_null(lower(regexp_extract("value", quantity_pattern, 2))), label_unit
    )
    conversion = coalesce(
        *[
            when(
                col("spelling").rlike(rf"\A(?:{unit_pattern})\z"),
                struct(lit(unit), lit(factor)),
            )
            for unit_pattern, (unit, factor) in UNIT_CONVERSIONS.items()
        ]
    )
    return (
        facts.withColumns({"number": number, "spelling": raw_unit})
        .withColumn(
            "standard",
            when(isnotnull("number"), conversion).cast(
                "struct<unit:string,factor:double>"
            ),
        )
        .withColumn(
            "amount", F.round(col("number") * coalesce("standard.factor", lit(1.0)), 6)
        )
        .select(*passthrough_columns, "label", "value", "amount", "standard.unit")
    )


def _split_statements(text: Column) -> Column:
    for pattern, replacement in [
        (_QUOTED_PAIR, "\n$1: $2$3$4\n"),
        *_HTML_LABEL_REPLACEMENTS,
    ]:
        text = regexp_replace(text, pattern, replacement)
    text = regexp_replace(plain_text(text), r"[\s\xA0&&[^\n]]++", " ")
    for pattern in _STATEMENT_DELIMITERS:
        text = regexp_replace(text, pattern, "$1\n")
    return transform(split(text, "\n"), _unescape_json)


def _unescape_json(statement: Column) -> Column:
    """Decode JSON escape sequences in a statement."""
    decoded = get_json_object(concat(lit('["'), statement, lit('"]')), "$[0]")
    return coalesce(when(statement.contains("\\"), decoded), statement)


def _parse_facts(statement: Column) -> Column:
    def extract_matches(label: Column, pattern: str, group_index: int) -> Column:
        values = regexp_extract_all(statement, lit(pattern), group_index)
        return transform(
            values, lambda value: named_struct(lit("label"), label, lit("value"), value)
        )

    labelled_facts = extract_matches(
        lower(trim(regexp_extract(statement, _LABEL_VALUE_PAIR, 1))),
        _LABEL_VALUE_PAIR,
        2,
    )
    phrase_facts = concat(
        *[
            extract_matches(lit(label), f"(?i){phrase}", 1)
            for label, phrase in PHRASE_PATTERNS
        ]
    )
    return concat(
        labelled_facts,
        when(statement.rlike(r"(?i)\d|\bmade "), phrase_facts).otherwise(array()),
    )

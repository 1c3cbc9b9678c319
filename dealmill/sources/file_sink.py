"""Write column values to individual files from the executors, which Spark's built-in writers do not support."""

import re
import sys
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle the UDF by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_INVALID_FILENAME_CHARS = re.compile(r"[/\\\x00%]")


def save_file(output_dir: str, name: Column, content: Column) -> Column:
    """Write each non-null ``content`` value to the file ``name`` in ``output_dir`` and return its size in bytes.

    ``output_dir`` must be a shared storage URI accessible to PyArrow. Slashes, NUL and ``%`` in file names are
    percent-encoded to prevent path traversal. Writes are idempotent: a retried task writes the same bytes.
    """

    @arrow_udf("bigint")
    def save(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        fs, path = FileSystem.from_uri(quote(output_dir, safe=":/@"))
        fs.create_dir(path)
        for names, contents in batches:
            sizes = []
            for file_name, data in zip(names.to_pylist(), contents.to_pylist()):
                if data is not None:
                    safe_name = _INVALID_FILENAME_CHARS.sub(
                        lambda match: quote(match[0], safe=""), file_name
                    )
                    with fs.open_output_stream(
                        f"{path}/{safe_name}", compression=None
                    ) as file:
                        file.write(data)
                sizes.append(None if data is None else len(data))
            yield pa.array(sizes, pa.int64())

    return save.asNondeterministic()(name, content)

"""Daily CSV exports, one ``export_date=yyyy-MM-dd`` folder each, read and written losslessly."""

import re
import uuid
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadlake.schemas import EXPORTED_LINE, MALFORMED_RECORD, STRING, build_schema
from leadlake.sources.folders import Folder

_PARTITION_PREFIX = "export_date="
# RFC 4180 quoting. An unquoted empty field is null and a quoted one is an empty string.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to U+0000, which would cause that character to be dropped from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_HEADER_BYTES = 4096


def write_exports(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write ``df`` to a new folder as CSV, partitioned by export date.

    Multiline CSV files are not splittable, so files are kept small.
    """
    writer = df.write.options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=rows_per_file
    )
    writer.partitionBy("export_date").csv(path)


def list_export_folders(spark: SparkSession, path: str) -> dict[date, str]:
    """Map each export date to its partition folder, oldest first, including empty partitions."""
    root = Folder(spark, path)
    names = [name for name in root.names() if name.startswith(_PARTITION_PREFIX)]
    if not names:
        raise FileNotFoundError(
            f"{path} has no folder named {_PARTITION_PREFIX}yyyy-MM-dd"
        )
    return {
        date.fromisoformat(name.removeprefix(_PARTITION_PREFIX)): root / name
        for name in names
    }


def read_exports(
    spark: SparkSession, path: str, schema: StructType = EXPORTED_LINE
) -> DataFrame:
    """Read exports under ``path`` by column position, without inference, trimming or filtering.

    Adds a ``malformed_record`` column with the raw text of any row that has too many or too few
    fields. It is null for well-formed rows.
    """
    # Spark converts every field that equals nullValue to null, even a quoted one. A sentinel that
    # no export contains keeps empty strings and the literal NULL distinct from real nulls.
    options = {
        "nullValue": uuid.uuid4().hex,
        "columnNameOfCorruptRecord": MALFORMED_RECORD,
    }
    read_schema = build_schema(schema, **{MALFORMED_RECORD: STRING})
    last_col = [name for name in schema.names if name != "export_date"][-1]

    def read_csv(line_sep: str, files: list[str] | None = None) -> DataFrame:
        # Given a two-character lineSep, the parser would also normalize it inside quoted values.
        reader = spark.read.options(**_CSV_OPTIONS, **options, lineSep=line_sep[-1])
        df = reader.csv(path, read_schema, multiLine=True)
        if files:
            df = df.where(
                F.regexp_replace("_metadata.file_path", ":/+", ":/").isin(files)
            )
        if line_sep == "\r\n":
            without_cr = F.when(
                F.col(last_col) != "\r", F.regexp_replace(last_col, r"\r\z", "")
            )
            df = df.withColumn(last_col, without_cr).where(
                ~F.col(MALFORMED_RECORD).eqNullSafe("\r")
            )
        return df.select(read_schema.names)

    uris = read_csv("\n").inputFiles()
    files_by_sep = defaultdict(list)
    with ThreadPoolExecutor() as pool:
        for uri, line_sep in zip(
            uris, pool.map(partial(_detect_line_separator, spark), uris)
        ):
            files_by_sep[line_sep].append(re.sub(":/+", ":/", uri))
    if len(files_by_sep) > 1:
        return reduce(
            DataFrame.union, [read_csv(*group) for group in files_by_sep.items()]
        )
    return read_csv(next(iter(files_by_sep), "\n"))


def filter_well_formed(exports_df: DataFrame) -> DataFrame:
    """Return the rows from ``read_exports`` that match the schema."""
    return exports_df.where(F.isnull(MALFORMED_RECORD)).drop(MALFORMED_RECORD)


def filter_malformed(exports_df: DataFrame) -> DataFrame:
    """Return malformed rows. Columns may be misaligned, so only the raw record is reliable."""
    return exports_df.where(F.isnotnull(MALFORMED_RECORD))


def _detect_line_separator(spark: SparkSession, uri: str) -> str:
    """Detect a file's line separator from its header row, defaulting to LF."""
    folder, _, name = unquote(uri).rpartition("/")
    head = Folder(spark, folder).read_start(name, _HEADER_BYTES)
    return match[0].decode() if (match := re.search(rb"\r\n?|\n", head)) else "\n"

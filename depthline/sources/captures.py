"""Read raw CSV captures, resolving columns from each file's own header.

Spark's CSV reader binds all files to one header by position, which silently shifts values when a
file orders its columns differently. This module reads files as text lines, so large files are still
split across tasks. The first pass finds each file's header and the second uses it to extract fields.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depthline.functions.numeric import exact_col, nullify_non_finite
from depthline.functions.text import is_lossless_double, parse_field, split_fields
from depthline.operators.joins import join_lookup
from depthline.schema import REQUIRED_COLUMNS, SEQ, SYMBOL, TIME
from depthline.sources import storage
from depthline.sources.tables import Written, create_empty_df
from depthline.sources.workspace import stage

# Captures are named <symbol>_<file id>.<suffix>, with the symbol percent-encoded where needed.
# The ID defines the delivery order. Without one, the whole stem is the symbol.
CAPTURE_NAME_PATTERN = r"(?s)^(.*?)(?:_(-?\d+))?(?:\.csv)?(?:\.[^._]*)?$"

# Optional Parquet table listing a directory's files. Its symbols override those in the file names.
MANIFEST = "_manifest/files"
MANIFEST_SCHEMA = "name string, symbol string, has_no_bytes boolean"

# Extra columns with known types: prices and sizes at deeper book levels, and the recorder's note.
BOOK_LEVEL_PATTERN = re.compile(r"(bids|asks)_(distance|(\w+_)?notional)_\d+")
TEXT_COLUMNS = ("feed_note",)

# Prefix for extra columns whose names collide with existing ones, e.g. `seq`, `path` or `Spread`.
RENAMED_COLUMN_PREFIX = "csv_"
# Undeclared columns beyond this limit are stored in the `OTHER_FIELDS` map.
MAX_COLUMNS, OTHER_FIELDS = 2_000, "other_fields"

FILE_COLUMNS = ("path", "file_id", SYMBOL)
REJECTED_FILE_SCHEMA = (
    "path string, file_id long, symbol string, status string, missing_columns string"
)


def get_required_columns(timestamp_column: str = TIME) -> list[str]:
    """Return the required column names, using the input's timestamp column name."""
    return [timestamp_column if name == TIME else name for name in REQUIRED_COLUMNS]


def parse_capture_name(path: Column) -> dict[str, Column]:
    """Extract `file_id` and `symbol` from a capture's file name."""
    file_name = F.substring_index(path, "/", -1)
    return {
        "file_id": F.regexp_extract(file_name, CAPTURE_NAME_PATTERN, 2).try_cast(
            "long"
        ),
        SYMBOL: percent_decode(F.regexp_extract(file_name, CAPTURE_NAME_PATTERN, 1)),
    }


def percent_decode(text: Column) -> Column:
    """Decode %XX escapes, returning the text unchanged if its encoding is invalid."""
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def validate_file_contents(files_df: DataFrame) -> DataFrame:
    """Validate each file in a DataFrame of `file_id`, `path` and full file `content`."""
    text = F.regexp_replace("content", r"^\uFEFF", "")
    lines_df = files_df.select(
        "file_id", "path", F.posexplode(F.split(text, "\n")).alias("at", "line")
    )
    return _validate_files(
        lines_df.withColumn("offset", F.lit(0)), ["file_id", "path"], REQUIRED_COLUMNS
    )


def find_empty_files(
    spark: SparkSession, path: str, n_files_read: int = 0
) -> DataFrame:
    """Return the zero-byte files at or under `path`, which Spark skips, as `REJECTED_FILE_SCHEMA`.

    Uses the manifest if present. Otherwise lists the files, unless `n_files_read` covers them all.
    """
    if (manifest_df := _manifest(spark, path)) is not None:
        file_path = F.concat(
            F.lit(storage.qualify_path(spark, path) + "/"), "name"
        ).alias("path")
        files_df = (
            manifest_df.filter("has_no_bytes").select(file_path, SYMBOL).distinct()
        )
    elif storage.count_files(spark, path) > n_files_read:
        rows = [(file_path,) for file_path in storage.list_empty_files(spark, path)]
        files_df = spark.createDataFrame(rows, "path string").withColumns(
            parse_capture_name(F.col("path"))
        )
    else:
        return create_empty_df(spark, REJECTED_FILE_SCHEMA)
    is_csv = F.col("path").endswith(".csv")
    return files_df.select(
        "path",
        parse_capture_name(F.col("path"))["file_id"].alias("file_id"),
        SYMBOL,
        F.when(is_csv, "empty").otherwise("unsupported_format").alias("status"),
        F.when(is_csv, ",".join(sorted(REQUIRED_COLUMNS))).alias("missing_columns"),
    )


@dataclass(frozen=True)
class Captures:
    """A set of scanned capture files, ready to be parsed.

    `files` has one row per file of non-zero size: `path`, `file_id`, `symbol`, `status`, `missing_columns`,
    `n_rows` and its header. The status is "unsupported_format", "empty", "missing_columns" or "ok".
    """

    lines: DataFrame
    files: Written
    timestamp_column: str

    @classmethod
    def scan(
        cls,
        spark: SparkSession,
        paths: Sequence[str],
        timestamp_column: str = TIME,
        folder: str | None = None,
    ) -> "Captures":
        """Validate every file at or under `paths`. Only *.csv files are opened.

        The manifest, if any, is read from `folder`, which defaults to the first path.
        """
        paths = [str(path) for path in paths]
        text_df = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
        uri = F.col("_metadata.file_path").alias("uri")
        lines_df = text_df.filter(uri.endswith(".csv")).select(
            uri,
            F.col("_metadata.file_block_start").alias("offset"),
            F.col("value").alias("line"),
        )
        uris_df = spark.read.load(paths, "binaryFile", recursiveFileLookup=True).select(
            uri
        )
        indexed_df = lines_df.withColumn("at", F.monotonically_increasing_id())
        validation_df = _validate_files(
            indexed_df.unionByName(uris_df, allowMissingColumns=True),
            ["uri"],
            get_required_columns(timestamp_column),
            path=percent_decode(F.col("uri")),
        ).withColumns(parse_capture_name(F.col("path")))
        if paths and (manifest_df := _manifest(spark, folder or paths[0])) is not None:
            symbols_df = manifest_df.groupBy("name").agg(F.max(SYMBOL).alias("listed"))
            with_name_df = validation_df.withColumn(
                "name", F.substring_index("path", "/", -1)
            )
            validation_df = with_name_df.join(symbols_df, "name", "left")
            validation_df = validation_df.withColumn(
                SYMBOL, F.coalesce("listed", SYMBOL)
            )
        metrics = {
            "n_refused": F.count_if(F.col("status") != "ok"),
            "header_bytes": F.avg(F.octet_length("header") + 32 * F.size("columns")),
        }
        return cls(
            lines_df, stage(validation_df, "files", metrics=metrics), timestamp_column
        )

    @property
    def n_refused(self) -> int:
        """The number of rejected files."""
        return self.files.metrics["n_refused"]

    def refused(self) -> DataFrame:
        """Return the rejected files and their rejection reasons."""
        rejected_df = self.files.rows.filter(F.col("status") != "ok")
        return rejected_df.select(*FILE_COLUMNS, "status", "missing_columns")

    def snapshots(
        self, extra_types: Mapping[str, str] | None = None, symbol_column: str = ""
    ) -> DataFrame:
        """Parse each data line of the accepted files into a typed row, without cleaning.

        All extra columns are kept, and are null for files without them. Columns in `extra_types`
        use the declared type and are always present. `seq` gives the delivery order. Each row uses
        its file's symbol unless it has a value in `symbol_column`.
        """
        declared_types = dict(extra_types or {})
        known_columns = {
            *get_required_columns(self.timestamp_column),
            *declared_types,
            symbol_column,
        }
        extra_columns = (
            self.files.rows.filter(F.col("status") == "ok")
            .select(F.posexplode(_deduplicate_column_names()).alias("position", "name"))
            .filter(~F.col("name").isin("", *known_columns))
            .groupBy("name")
            .agg(F.count("*").alias("n_files"), F.min("position").alias("position"))
            .orderBy(F.desc("n_files"), "position", "name")
            .take(MAX_COLUMNS + 1)
        )
        inferred_types = self._infer_types(
            [row.name for row in extra_columns[:MAX_COLUMNS]]
        )
        return self._parse(
            declared_types | inferred_types,
            symbol_column,
            len(extra_columns) > MAX_COLUMNS,
        )

    def snapshots_with_fixed_schema(self, extra_types: Mapping[str, str]) -> DataFrame:
        """Parse like `snapshots`, but store undeclared columns as strings in the `other_fields` map."""
        return self._parse(extra_types, with_others=True)

    def _infer_types(self, names: list[str]) -> dict[str, str]:
        """Infer column types. Unknown columns cost an extra scan: double if lossless, else string."""
        types = {
            name: "double" if BOOK_LEVEL_PATTERN.fullmatch(name) else "string"
            for name in names
        }
        unknown_names = [
            name
            for name in names
            if types[name] == "string" and name not in TEXT_COLUMNS
        ]
        if unknown_names:
            values = F.transform(
                "positions", lambda position: F.get("fields", position)
            )
            fields_df = self._records(unknown_names).select(
                F.posexplode(values).alias("index", "field")
            )
            all_numeric = F.every(is_lossless_double(F.col("field")))
            checks_df = (
                fields_df.filter(F.col("field") != "").groupBy("index").agg(all_numeric)
            )
            types |= {
                unknown_names[index]: "double"
                for index, numeric in checks_df.collect()
                if numeric
            }
        return types

    def _parse(
        self,
        extra_types: Mapping[str, str],
        symbol_column: str = "",
        with_others: bool = False,
    ) -> DataFrame:
        types = {**dict.fromkeys(REQUIRED_COLUMNS, "double"), TIME: "timestamp"}
        # Spark column names are case-insensitive, so names that differ only in case collide.
        used_names = {*FILE_COLUMNS, "row_index", SEQ, OTHER_FIELDS, *types}
        for name, dtype in extra_types.items():
            while name.lower() in used_names:
                name = RENAMED_COLUMN_PREFIX + name
            used_names.add(name.lower())
            types[name] = dtype

        names = [
            *get_required_columns(self.timestamp_column),
            *extra_types,
            symbol_column,
        ]
        *fields, row_symbol = (
            F.expr(f"get(fields, positions[{i}])") for i in range(len(names))
        )
        symbol = F.coalesce(
            parse_field(row_symbol, "string") if symbol_column else SYMBOL, SYMBOL
        )
        other_fields = F.transform_values(
            "others", lambda _, position: F.get("fields", position)
        )
        non_empty_others = F.map_filter(
            other_fields, lambda _, field: field != ""
        ).alias(OTHER_FIELDS)
        raw_df = self._records(names).select(
            "path",
            "file_id",
            symbol.alias(SYMBOL),
            F.get("fields", 0).try_cast("long").alias("row_index"),
            *(field.alias(name) for name, field in zip(types, fields)),
            *([non_empty_others] if with_others else []),
        )
        typed_columns = {
            name: parse_field(exact_col(name), dtype) for name, dtype in types.items()
        }
        seq = derive_seq(F.col("file_id"), F.col("path"), F.col("row_index"))
        return nullify_non_finite(raw_df.withColumns({**typed_columns, SEQ: seq}))

    def _records(self, names: list[str]) -> DataFrame:
        """Split data lines into `fields`, with indexes of `names` in `positions` and the rest in `others`.

        A task cannot distinguish a file's header from a later duplicate of it, so all matching lines
        are filtered out and the duplicates counted during the scan are added back.
        """

        def get_position(name: Column) -> Column:
            return (F.array_position("columns", name) - 1).cast("int")

        other_names = F.array_except("columns", F.lit(["", *names]))
        files_df = self.files.rows.withColumn(
            "columns", _deduplicate_column_names()
        ).select(
            "uri",
            *FILE_COLUMNS,
            F.transform(F.lit(names), get_position).alias("positions"),
            F.map_from_arrays(
                other_names, F.transform(other_names, get_position)
            ).alias("others"),
            F.when(F.col("status") == "ok", F.col("header")).alias("header"),
            "n_header_repeats",
        )
        row_bytes = (
            512 + 4 * len(names) + 2 * int(self.files.metrics["header_bytes"] or 0)
        )
        lines_df = self.lines.filter(_is_non_blank_line()).select(
            "uri", _line_text().alias("line")
        )
        joined_df = join_lookup(
            lines_df,
            replace(self.files, rows=files_df),
            ["uri"],
            "line",
            row_bytes=row_bytes,
        )
        repeated_headers = F.explode(
            F.array_repeat("header", F.col("n_header_repeats").cast("int"))
        )
        return (
            joined_df.filter(F.col("line") != F.col("header"))
            .unionByName(
                files_df.filter(F.col("header").isNotNull()).withColumn(
                    "line", repeated_headers
                )
            )
            .withColumn("fields", split_fields(F.col("line")))
        )


def derive_seq(file_id: Column, path: Column, row_index: Column) -> Column:
    """Build a `seq` sort key for rows without one: file ID (or path if null), then row index."""
    sort_key = F.struct(file_id, F.when(file_id.isNull(), path), row_index)
    return sort_key.cast("struct<file_id: long, path: string, row_index: long>")


def _manifest(spark: SparkSession, folder: str) -> DataFrame | None:
    path = f"{folder}/{MANIFEST}"
    return (
        spark.read.schema(MANIFEST_SCHEMA).parquet(path)
        if storage.exists(spark, path)
        else None
    )


def _deduplicate_column_names() -> Column:
    """Suffix duplicate names in a header's `columns` with their position, e.g. `a.9`."""

    def make_unique(name: Column, position: Column) -> Column:
        is_first = F.array_position("columns", name) == position + 1
        return F.when(is_first, name).otherwise(
            F.concat_ws(".", name, position.cast("string"))
        )

    return F.transform("columns", make_unique)


def _line_text() -> Column:
    line = F.col("line")
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _is_non_blank_line() -> Column:
    return F.col("line").rlike(r"\S")


def _validate_files(
    lines_df: DataFrame,
    keys: list[str],
    required_columns: Sequence[str],
    path: Column | None = None,
) -> DataFrame:
    """Return one validation result per file. Lines are ordered by split `offset`, then by `at`."""
    # A header with no required column is equivalent to an empty one, so such lines can be blanked.
    # Partial aggregation then reduces each split's data lines to one row before the shuffle.
    has_required_name = F.lit(False)
    for name in required_columns:
        has_required_name |= F.col("line").contains(name)
    text = (
        F.when(has_required_name, _line_text())
        .when(_is_non_blank_line(), "")
        .alias("text")
    )
    is_non_blank = F.col("text").isNotNull()
    sort_key = F.when(is_non_blank, F.struct("offset", "at"))
    files_df = (
        lines_df.groupBy(*keys, "offset", text)
        .agg(F.min("at").alias("at"), F.count("*").alias("n"))
        .groupBy(*keys)
        .agg(
            F.min_by("text", sort_key).alias("header"),
            F.min_by(F.col("n") - 1, sort_key).alias("n_header_repeats"),
            F.sum(F.when(is_non_blank, F.col("n"))).alias("n_lines"),
        )
        .withColumn("path", F.col("path") if path is None else path)
        .withColumn("columns", split_fields(F.coalesce("header", F.lit(""))))
    )
    is_csv = F.col("path").endswith(".csv")
    n_rows = F.greatest(F.col("n_lines") - 1, F.lit(0))
    missing_columns = F.array_except(F.lit(sorted(required_columns)), "columns")
    status = (
        F.when(~is_csv, "unsupported_format")
        .when(n_rows == 0, "empty")
        .when(F.size(missing_columns) > 0, "missing_columns")
        .otherwise("ok")
    )
    validation_columns = {
        "status": status,
        "missing_columns": F.when(is_csv, F.array_join(missing_columns, ",")),
        "n_rows": F.when(is_csv, n_rows),
    }
    return files_df.withColumns(validation_columns).drop("n_lines")

"""Bronze layer: the data and state persisted for each platform between ingestion runs."""

import hashlib
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import schema_of_variant_agg, try_parse_json
from pyspark.sql.types import StringType, StructField, StructType

from hirelake.operators.rows import union_all
from hirelake.sources.feeds import LINEAGE, Feed
from hirelake.sources.files import Folder, file_stream
from hirelake.sources.snapshots import UNTYPED, common_type
from hirelake.sources.store import Table

_RESERVED_COLUMNS = {*LINEAGE.names, "reject_reason", "file_text"}

# Maps variant schema type names to the SQL types used for parsing. Mixed-type values (VARIANT) stay strings.
_NESTED_TYPES = {
    "OBJECT": "STRUCT",
    "DECIMAL": "DOUBLE",
    "VOID": "STRING",
    "VARIANT": "STRING",
}


class Bronze:
    """A platform's captures table, quarantine table and ingestion progress, stored under ``root``.

    Every JSON field is stored as a string, so type changes lose no data and existing files never need
    rewriting. Inferred types are stored in the schema metadata and applied by ``read_typed``.

    Captures that predate the first ingestion can be supplied as plain Parquet. If ``history_dir`` (default:
    ``root``) contains ``<platform>_captures.parquet``, it is read in place as part of Bronze.
    """

    def __init__(
        self, spark: SparkSession, root: str, feed: Feed, history_dir: str | None = None
    ):
        self.spark = spark
        self.feed = feed
        self.captures = Table(spark, f"{root}/{feed.bronze_name}")
        self.quarantine = Table(spark, f"{root}/{feed.platform}_quarantine")
        self.progress_dir = f"{root}/progress/{feed.platform}"
        # A glob pattern lets the streaming file source accept a single file as well as a folder.
        folder = Folder(spark, history_dir or root)
        pattern = f"{feed.bronze_name}[.]parquet"
        self.history = f"{folder.path}/{pattern}" if folder.find(pattern) else None

    def read(self) -> DataFrame:
        if self.history and not self.captures.exists():
            return self._read_history()[0]
        return union_all([*self._read_history(), self.captures.read()])

    def stream(self, files_per_batch: int) -> DataFrame:
        """Stream the documented columns. A run sees the captures that were ingested before this call."""
        paths = [self.history] if self.history else []
        if not paths or self.captures.exists():
            paths.append(self.captures.glob())
        reader = file_stream(self.spark, files_per_batch).schema(
            self.feed.bronze_schema
        )
        return union_all(map(reader.parquet, paths))

    def read_typed(self) -> DataFrame:
        """Read the captures with each undocumented field cast to its inferred type."""
        return self.read().selectExpr(*self.typed_columns())

    def typed_columns(self) -> list[str]:
        """Return the SQL expressions for ``read_typed``. Nested schemas are inferred from all stored values."""
        known = self.field_types()
        types = {
            name: known[field]
            for field, name in self._columns(known).items()
            if field not in self.feed.fields
        }
        casts = {
            name: f"try_cast(`{name}` AS {dtype})"
            for name, dtype in types.items()
            if dtype != UNTYPED
        }
        if nested := [
            name for name, dtype in types.items() if dtype in ("array", "struct")
        ]:
            schemas = self.captures.read().agg(
                *(schema_of_variant_agg(try_parse_json(name)) for name in nested)
            )
            casts |= {
                name: _build_parse_sql(name, ddl)
                for name, ddl in zip(nested, schemas.first(), strict=True)
            }
        return [
            f"{casts[name]} AS `{name}`" if name in casts else f"`{name}`"
            for name in self._schema(known).names
        ]

    def field_types(self) -> dict[str, str]:
        """Return the inferred type of every JSON field seen so far."""
        columns = self.captures.schema() or []
        return {
            column.metadata["field"]: column.metadata["type"]
            for column in columns
            if column.metadata
        }

    def columns(self) -> dict[str, str]:
        """Map each known JSON field to its column name, in table order."""
        return self._columns(self.field_types())

    def schema(self) -> StructType:
        return self._schema(self.field_types())

    def create(self) -> None:
        if not self.captures.exists():
            self.captures.set_schema(self.schema())

    def widen(self, profile: DataFrame) -> None:
        """Evolve the schema by merging in the ``field_name`` and ``data_type`` rows of a field profile."""
        known_types = self.field_types()
        merged_types = dict(known_types)
        for field, data_type in sorted(
            profile.select("field_name", "data_type").collect()
        ):
            merged_types[field] = common_type(
                merged_types.get(field, UNTYPED), data_type
            )
        if merged_types != known_types:
            self.captures.set_schema(self._schema(merged_types))

    def files_from_elsewhere(self, stream_id: str) -> DataFrame | None:
        """Return the ``source_file`` of captures not tracked by this stream's checkpoint, if there are any."""
        commits = [
            commit
            for commit in self.captures.commits()
            if commit.label.split(".")[0] not in ("", stream_id)
        ]
        dfs = self._read_history() + (
            [self.captures.read_commits(commits)] if commits else []
        )
        return union_all(df.select("source_file") for df in dfs) if dfs else None

    def _read_history(self) -> list[DataFrame]:
        return (
            [self.spark.read.schema(self.feed.bronze_schema).parquet(self.history)]
            if self.history
            else []
        )

    def _columns(self, types: Mapping[str, str]) -> dict[str, str]:
        documented = {field: field for field in self.feed.fields}
        reserved = _RESERVED_COLUMNS | {field.lower() for field in documented}
        return documented | {
            field: _resolve_column_name(field, reserved)
            for field in types
            if field not in documented
        }

    def _schema(self, types: Mapping[str, str]) -> StructType:
        meta = {
            field: {"field": field, "type": data_type}
            for field, data_type in types.items()
        }
        columns = self._columns(types).items()
        return StructType(
            [
                *(
                    StructField(name, StringType(), True, meta.get(key))
                    for key, name in columns
                ),
                *LINEAGE,
            ]
        )


def _resolve_column_name(field: str, reserved: set[str]) -> str:
    """Return a new JSON field's name if it is an unreserved lowercase identifier, else a sanitized name with a hash.

    This avoids collisions: Spark treats ``Title`` and ``title`` as the same column, and a scraper may emit a reserved
    name such as ``source_file``.
    """
    if re.fullmatch("[a-z][a-z0-9_]*", field) and field not in reserved:
        return field
    digest = hashlib.sha256(field.encode()).hexdigest()[:12]
    return f"_{re.sub('[^a-z0-9]+', '_', field.lower())}_{digest}"


def _build_parse_sql(column: str, variant_schema: str) -> str:
    """Build SQL that parses a JSON column using the schema inferred by ``schema_of_variant``."""
    if "<" not in variant_schema:
        return f"`{column}`"
    token_pattern = rf"`[^`]*`|\w+:|\b({'|'.join(_NESTED_TYPES)})(?:\(\d+,\d+\))?"
    data_type = re.sub(
        token_pattern,
        lambda match: _NESTED_TYPES.get(match[1], match[0]),
        variant_schema,
    )
    escaped_type = re.sub(r"['\\]", r"\\\g<0>", data_type)
    return f"from_json(`{column}`, '{escaped_type}')"

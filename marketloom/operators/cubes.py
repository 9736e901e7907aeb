"""Decode statistical cubes in JSON-stat format.

A cube lists its dimensions in ``id`` and their lengths in ``size``, and keys each value by its
row-major position. Every document is decoded from its own metadata, so documents with different
dimensions, codes or periods can share a table and a query plan.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_position,
    array_size,
    call_function,
    coalesce,
    col,
    concat,
    count,
    create_map,
    explode,
    forall,
    get,
    greatest,
    inline,
    lit,
    map_entries,
    map_keys,
    map_values,
    map_zip_with,
    max_by,
    sort_array,
    struct,
    transform,
    try_element_at,
    try_multiply,
    when,
)

from marketloom.functions.dates import calendar_parts, parse_month
from marketloom.functions.nested import length_or_zero, let, struct_to_map
from marketloom.operators.documents import get_lineage_columns

CUBE_SCHEMA = (
    "id array<string>, size array<bigint>, updated string, source string, version string, error_code bigint, "
    "dimension map<string, struct<category: struct<index: map<string, bigint>, label: map<string, string>>>>, "
    "value map<string, double>"
)

PUBLICATION_COLUMNS = ("updated", "source", "version")

_MAX_POSITION = 2**63 - 1


def cell_capacity(sizes: Column) -> Column:
    """Return the number of cells for the given dimension sizes, or 0 if any size is null or negative."""

    def multiply(product: Column, size: Column) -> Column:
        return coalesce(
            try_multiply(product, greatest(size, lit(0))), lit(_MAX_POSITION)
        )

    return aggregate(sizes, lit(1).cast("bigint"), multiply)


def is_valid_cell(key: Column, value: Column, capacity: Column) -> Column:
    """Check that an entry of a cube's ``value`` map is non-null and its position is in bounds."""
    position = key.try_cast("bigint")
    return value.isNotNull() & (position >= 0) & (position < capacity)


def _get_dimension_maps(dimension: Column | str) -> Column:
    """Return a parsed cube's ``index`` and ``label`` maps for the given dimension."""
    return try_element_at("dimension", lit(dimension))["category"]


def _build_code_entries(listed: Column) -> Column:
    """Build a dimension's (coordinate, code, label) structs, matching codes to labels by hash lookup."""
    entries_by_code = map_zip_with(
        listed["index"],
        coalesce(listed["label"], create_map().cast("map<string, string>")),
        lambda code, coord, label: struct(
            coord.alias("at"), code.alias("code"), label.alias("label")
        ),
    )
    return F.slice(map_values(entries_by_code), 1, F.size(listed["index"]))


def _build_axes() -> Column:
    """Build each dimension's stride, length and sorted ``entries``, excluding entries that share a coordinate."""

    def drop_ambiguous(entries: Column) -> Column:
        def has_unique_coordinate(entry: Column, index: Column) -> Column:
            before, after = (get(entries, index + offset)["at"] for offset in (-1, 1))
            return (
                (entry["at"] >= 0)
                & ~entry["at"].eqNullSafe(before)
                & ~entry["at"].eqNullSafe(after)
            )

        return F.filter(entries, has_unique_coordinate)

    def build_axis(name: Column, index: Column) -> Column:
        stride = cell_capacity(F.slice("size", index + 2, array_size("size")))
        # A cube with an empty dimension has no cells; clamping to 1 only prevents division by zero.
        return struct(
            greatest(stride, lit(1)).alias("stride"),
            greatest(get("size", index), lit(1)).alias("length"),
            let(
                sort_array(_build_code_entries(_get_dimension_maps(name))),
                drop_ambiguous,
            ).alias("entries"),
        )

    return transform("id", build_axis)


def _find_entry_index(axis: Column, position: Column) -> Column:
    """Return a position's entry index on an axis, or null. Falls back to binary search if codes are missing."""
    target = call_function("div", position, axis["stride"]) % axis["length"]

    def get_coordinate(index: Column) -> Column:
        return get(axis["entries"], index)["at"]

    search_result = aggregate(
        array(*(lit(1 << bit) for bit in reversed(range(31)))),
        lit(0),
        lambda index, step: when(
            get_coordinate(index + step) <= target, index + step
        ).otherwise(index),
        lambda index: when(get_coordinate(index) == target, index),
    )
    return when(
        get_coordinate(target.try_cast("int")) == target, target.try_cast("int")
    ).otherwise(search_result)


def _get_axis_entry(axes: Column, entry_indices: Column, axis_index: Column) -> Column:
    return get(get(axes, axis_index)["entries"], get(entry_indices, axis_index))


def _get_axis_index(dimension: Column) -> Column:
    return array_position("id", dimension).cast("int") - 1


def decode_cells(
    cubes: DataFrame,
    passthrough_cols: Sequence[str],
    code_dims: Sequence[str] = (),
    labels: Mapping[str, str] | None = None,
    listed: Column | None = None,
    spell: Callable[[Column, Column], Column] = lambda _dimension, code: code,
) -> DataFrame:
    """Flatten parsed cubes to one row per cell with ``position``, ``value`` and ``passthrough_cols``.

    Each dimension in ``code_dims`` becomes a code column of the same name, and ``labels`` maps additional output
    columns to the dimension whose label they hold. ``listed`` is an array of dimensions that may vary by cube; their
    codes are formatted by ``spell`` and returned in the ``listed`` array column. Missing dimensions yield null.
    Out-of-range positions and cells without exactly one code on every dimension of their cube are dropped.

    Each cube's axes are sorted once and each cell is looked up once, so the cost is linear in document size.
    All lambdas run before the explode, so Spark can generate code for it without copying the axes to each cell.
    """

    def locate_cells(axes: Column, capacity: Column) -> Column:
        def build_cell(entry: Column) -> Column:
            indices = let(
                entry["key"].try_cast("bigint"),
                lambda pos: transform(axes, lambda axis: _find_entry_index(axis, pos)),
            )
            return struct(entry.alias("figure"), indices.alias("places"))

        entries = F.filter(
            map_entries("value"),
            lambda entry: is_valid_cell(entry["key"], entry["value"], capacity),
        )
        return F.filter(
            transform(entries, build_cell),
            lambda c: forall(c["places"], lambda i: i.isNotNull()),
        )

    def add_listed_codes(cells: Column, axes: Column, dims: Column) -> Column:
        def format_codes(indices: Column) -> Column:
            return transform(
                dims,
                lambda dim: spell(
                    dim, _get_axis_entry(axes, indices, _get_axis_index(dim))["code"]
                ),
            )

        return transform(
            cells, lambda cell: cell.withField("listed", format_codes(cell["places"]))
        )

    def build_cube_struct(axes: Column) -> Column:
        cells = let(
            cell_capacity(col("size")), lambda capacity: locate_cells(axes, capacity)
        )
        output_cells = (
            cells
            if listed is None
            else let(listed, lambda dims: add_listed_codes(cells, axes, dims))
        )
        return struct(axes.alias("_axes"), output_cells.alias("_cells"))

    def get_dimension_field(dimension: str, field: str) -> Column:
        return _get_axis_entry(
            col("_axes"), col("_cell.places"), _get_axis_index(lit(dimension))
        )[field]

    return (
        cubes.select(
            *passthrough_cols,
            "id",
            inline(transform(array(_build_axes()), build_cube_struct)),
        )
        .select(*passthrough_cols, "id", "_axes", explode("_cells").alias("_cell"))
        .select(
            *passthrough_cols,
            col("_cell.figure.key").cast("bigint").alias("position"),
            "_cell.figure.value",
            *(get_dimension_field(dim, "code").alias(dim) for dim in code_dims),
            *(
                get_dimension_field(dim, "label").alias(column)
                for column, dim in (labels or {}).items()
            ),
            *([] if listed is None else ["_cell.listed"]),
        )
    )


def flatten_cubes(cubes: DataFrame) -> DataFrame:
    """Return one row per document and cell, with ``coordinates`` as ``dimension=code`` sorted by dimension."""

    def format_coordinate(dimension: Column, code: Column) -> Column:
        return concat(dimension, lit("="), code)

    cells = decode_cells(
        cubes, ["doc_id", "dataset"], listed=sort_array("id"), spell=format_coordinate
    )
    return cells.select(
        "doc_id", "position", "dataset", col("listed").alias("coordinates"), "value"
    )


def _decode_monthly_cells(
    cubes: DataFrame,
    passthrough_cols: Sequence[str],
    code_dims: Sequence[str] = (),
    **kwargs: object
) -> DataFrame:
    """Decode cells and keep those whose ``time`` is a month, adding its first day as ``date``."""
    passthrough_cols = [
        "dataset",
        "landed_at",
        "doc_id",
        *passthrough_cols,
        *get_lineage_columns(cubes),
    ]
    cells = decode_cells(
        cubes, passthrough_cols, list(dict.fromkeys([*code_dims, "time"])), **kwargs
    )
    return cells.withColumn("date", parse_month(col("time"))).where(
        col("date").isNotNull()
    )


def monthly_table(
    cubes: DataFrame,
    code_dims: Sequence[str],
    labels: Mapping[str, str],
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Flatten monthly cells into a table, keeping every version of each cell.

    Each dimension in ``code_dims`` becomes a code column of the same name. ``labels`` maps an output
    column to the dimension whose label it holds.
    """
    return _decode_monthly_cells(
        cubes, passthrough_cols, code_dims, labels=labels
    ).withColumns(calendar_parts("date"))


def slice_series(cubes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Match monthly cells to catalog series by ``dim_filter``, adding each matching series' ``symbol``.

    Comparing every cell with every series of its dataset would be quadratic. A dataset's series filter
    on only a few distinct sets of dimensions, so each cell is projected onto those sets and equi-joined
    with the filter codes. A shuffle hash join builds on the filters, so no task buffers or sorts the cells.
    """
    empty_filter = array().cast("array<struct<dimension: string, code: string>>")
    pairs = sort_array(array_distinct(coalesce("dim_filter", empty_filter)))
    is_complete = forall(
        pairs, lambda pair: pair["dimension"].isNotNull() & pair["code"].isNotNull()
    )
    series_filters = catalog.where((col("feed") == "cube") & is_complete).select(
        "symbol",
        "dataset",
        pairs["dimension"].alias("filtered"),
        pairs["code"].alias("listed"),
    )
    matched_cubes = cubes.join(
        series_filters.select("dataset", "filtered").distinct(), "dataset"
    )
    return (
        _decode_monthly_cells(matched_cubes, ["filtered"], listed=col("filtered"))
        .join(series_filters.hint("shuffle_hash"), ["dataset", "filtered", "listed"])
        .select(
            "symbol",
            "date",
            "value",
            "landed_at",
            "doc_id",
            "position",
            *get_lineage_columns(cubes),
        )
    )


def code_lists(cubes: DataFrame) -> DataFrame:
    """Return one row per dataset, dimension and code, with its latest label, counts and first landing time."""
    document_cols = ["dataset", "landed_at", "doc_id"]
    label_stats = (
        cubes.select(*document_cols, explode("dimension").alias("dimension", "member"))
        .select(
            *document_cols,
            "dimension",
            inline(_build_code_entries(col("member.category"))),
        )
        .groupBy("dataset", "dimension", "code", "label")
        .agg(
            count("*").alias("doc_count"),
            F.min("landed_at").alias("first_landed_at"),
            F.max(struct("landed_at", "doc_id")).alias("last_seen"),
        )
    )
    return label_stats.groupBy("dataset", "dimension", "code").agg(
        max_by("label", when(col("label").isNotNull(), col("last_seen"))).alias(
            "label"
        ),
        count("label").alias("label_count"),
        F.sum("doc_count").alias("doc_count"),
        F.min("first_landed_at").alias("first_landed_at"),
    )


def period_index() -> Column:
    """Return a parsed cube's map from period to coordinate."""
    return _get_dimension_maps("time")["index"]


def cube_counts() -> dict[str, Column]:
    """Return expressions for a parsed cube's ``value_count`` (non-null values) and ``period_count``."""
    return {
        "value_count": length_or_zero(array_compact(map_values("value"))),
        "period_count": length_or_zero(map_keys(period_index())),
    }


def unpivot_period_index(
    documents: DataFrame, index_col: str, *, keep_nulls: bool = False
) -> DataFrame:
    """Unpivot a period index whose schema was inferred as a struct with one field per period.

    Returns each document's periods with their ``position`` and ``date``; ``is_ambiguous`` flags a
    position shared by multiple periods. ``keep_nulls`` also includes periods that appear only in other
    documents, with a null position.
    """
    periods = struct_to_map(col(index_col), "bigint", keep_nulls=keep_nulls)
    period_entries = transform(
        map_entries(periods),
        lambda e: struct(e["value"].alias("position"), e["key"].alias("period")),
    )

    def flag_ambiguous(entry: Column, index: Column) -> Column:
        neighbours = [get("_periods", index + offset)["position"] for offset in (-1, 1)]
        return entry.withField(
            "is_ambiguous", coalesce(entry["position"].isin(*neighbours), lit(False))
        )

    return (
        documents.select(
            "doc_id", "dataset", sort_array(period_entries).alias("_periods")
        )
        .select("doc_id", "dataset", inline(transform("_periods", flag_ambiguous)))
        .withColumn("date", parse_month(col("period")))
        .select("doc_id", "period", "dataset", "position", "is_ambiguous", "date")
    )

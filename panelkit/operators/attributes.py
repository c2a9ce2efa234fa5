"""Answer-record parsing and the three attribute tables.

Plan shape, chosen for very large record sets and a fixed-size taxonomy:

* key lists are split with native regex expressions and exploded in place, so
  parsing never shuffles;
* the taxonomy (a dimension of a few thousand rows) is joined by broadcast after
  its size has been checked, so the exploded occurrences are never shuffled for
  the join;
* count tables aggregate ``(ID, column)`` first, with map-side partial
  aggregation, and gather by ID second; a placeholder ID holding a large share
  of all rows therefore reaches the second step as at most one row per column;
* the column lists are the only thing collected, and they are bounded by the
  taxonomy's size.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelkit.functions.keys import attribute_column_name, is_header_row, split_keys
from panelkit.session import broadcast_if_bounded, cut_lineage

SINGLE_SELECT = "Single Select"
MULTI_SELECT = "Multi Select"
LINE_KEY = ["delivery_id", "line_no"]


def drop_header_rows(records: DataFrame) -> DataFrame:
    """Every row except header lines read as data (ID exactly ``'ID'``)."""
    return records.where(~is_header_row("ID"))


def split_answer_keys(records: DataFrame) -> DataFrame:
    """ID, delivery_id, line_no and the parsed key list of every row."""
    return records.select("ID", "delivery_id", "line_no", split_keys("ATTRIBUTES").alias("keys"))


def explode_keys(records: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row per key occurrence with its 1-based list position.

    Header rows are dropped; null IDs are kept. With ``keep_empty`` a row with
    no keys yields one row with null position and key.
    """
    gen = F.posexplode_outer if keep_empty else F.posexplode
    exploded = drop_header_rows(records).select(
        "ID", "delivery_id", "line_no", gen(split_keys("ATTRIBUTES")).alias("pos", "survey_value_key")
    )
    return exploded.select(
        "ID", "delivery_id", "line_no", (F.col("pos") + 1).cast("int").alias("position"), "survey_value_key"
    )


def distinct_keys(records: DataFrame) -> DataFrame:
    """Every distinct key in the (non-header) records, known or not."""
    return explode_keys(records).select("survey_value_key").distinct()


def filter_attribute_type(taxonomy: DataFrame, kind: str = MULTI_SELECT) -> DataFrame:
    """Taxonomy rows whose type equals ``kind`` exactly (case and blanks matter)."""
    return taxonomy.where(F.col("attribute_type") == F.lit(kind))


def usable_taxonomy(taxonomy: DataFrame) -> DataFrame:
    """Taxonomy rows with an attribute, plus their output column name."""
    return taxonomy.where(F.col("AttributeKey").isNotNull()).withColumn(
        "attribute_column", attribute_column_name("AttributeKey", "survey_value_key")
    )


def observed_keys(records: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Taxonomy keys that occur in some non-header record.

    The taxonomy's distinct keys are broadcast (size checked) into the exploded
    records, so only matching keys, deduplicated map-side, are shuffled.
    """
    tax_keys = taxonomy.select("survey_value_key").distinct()
    occurring = explode_keys(records).select("survey_value_key")
    return occurring.join(broadcast_if_bounded(tax_keys), "survey_value_key", "left_semi").distinct()


def observed_taxonomy(taxonomy: DataFrame, records: DataFrame) -> DataFrame:
    """Taxonomy rows (repeats kept) whose key occurs in some record."""
    seen = observed_keys(records, taxonomy)
    return taxonomy.join(F.broadcast(seen), "survey_value_key", "left_semi").select(
        "survey_value_key",
        "AttributeKey",
        "attribute_type",
        attribute_column_name("AttributeKey", "survey_value_key").alias("attribute_column"),
    )


def single_select_lookup(taxonomy: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """One attribute per single-select key: the greatest AttributeKey of its rows.

    With ``records``, only keys that occur in them are listed. Matching answers
    never depends on that restriction, so the table builders pass no records.
    """
    base = observed_taxonomy(taxonomy, records) if records is not None else taxonomy
    return (
        filter_attribute_type(base, SINGLE_SELECT)
        .where(F.col("AttributeKey").isNotNull())
        .groupBy("survey_value_key")
        .agg(F.max("AttributeKey").alias("AttributeKey"))
    )


def attach_taxonomy(records: DataFrame, taxonomy: DataFrame, how: str = "inner") -> DataFrame:
    """Attribute, type and column name for every key occurrence.

    ``how='inner'`` drops occurrences without a usable taxonomy row; ``'left'``
    keeps them once with nulls. A repeated taxonomy row doubles an occurrence.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    tax = usable_taxonomy(taxonomy).select("survey_value_key", "AttributeKey", "attribute_type", "attribute_column")
    return explode_keys(records).join(broadcast_if_bounded(tax), "survey_value_key", how).select(
        "ID", "delivery_id", "line_no", "position", "survey_value_key", "AttributeKey", "attribute_type", "attribute_column"
    )


def attribute_catalog(taxonomy: DataFrame, records: DataFrame) -> DataFrame:
    """``(output, column_name, AttributeKey, survey_value_key)`` for all three tables.

    When two taxonomy sources give one column name, the greatest AttributeKey
    (binary order) is reported.
    """
    observed = observed_taxonomy(taxonomy, records).where(F.col("AttributeKey").isNotNull())
    single = (
        filter_attribute_type(observed, SINGLE_SELECT)
        .groupBy("survey_value_key")
        .agg(F.max("AttributeKey").alias("AttributeKey"))
        .select(
            F.lit("single_select").alias("output"),
            F.col("AttributeKey").alias("column_name"),
            "AttributeKey",
            F.lit(None).cast("string").alias("survey_value_key"),
        )
        .distinct()
    )

    def named(df: DataFrame, output: str) -> DataFrame:
        best = F.max(F.struct("AttributeKey", "survey_value_key")).alias("src")
        return df.groupBy(F.col("attribute_column").alias("column_name")).agg(best).select(
            F.lit(output).alias("output"), "column_name", "src.AttributeKey", "src.survey_value_key"
        )

    multi = named(filter_attribute_type(observed, MULTI_SELECT), "multi_select")
    every = named(observed, "all_attributes")
    return single.unionByName(multi).unionByName(every)


@dataclass(frozen=True)
class Catalog:
    """Column lists of the three tables, sorted by name (collected, taxonomy-bounded)."""

    single_select: list[str]
    multi_select: list[str]
    all_attributes: list[str]


def collect_catalog(taxonomy: DataFrame, records: DataFrame) -> Catalog:
    rows = attribute_catalog(taxonomy, records).select("output", "column_name").collect()
    lists: dict[str, set[str]] = {"single_select": set(), "multi_select": set(), "all_attributes": set()}
    for r in rows:
        lists[r["output"]].add(r["column_name"])
    return Catalog(*(sorted(lists[k]) for k in ("single_select", "multi_select", "all_attributes")))


def _names_frame(spark, names: list[str], name_col: str) -> DataFrame:
    return spark.createDataFrame([(n, i) for i, n in enumerate(names)], f"{name_col} string, idx int")


def occurrences(records: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Occurrences with a usable taxonomy row (attach_taxonomy, inner)."""
    return attach_taxonomy(records, taxonomy, "inner")


def dense_from_sparse(sparse: str, size: int) -> "F.Column":
    """Expand a sorted ``array<struct<idx int, n bigint>>`` into ``size`` counts.

    Each sparse entry contributes the zeros since the previous entry and then
    its own count, and a tail of zeros closes the array: linear in ``size``, no
    per-cell lookup.
    """
    s = F.col(sparse)
    idxs = F.transform(s, lambda e: e["idx"])
    prev = F.concat(F.array(F.lit(-1)), F.slice(idxs, 1, F.greatest(F.size(idxs) - 1, F.lit(0))))
    blocks = F.transform(
        s,
        lambda e, j: F.transform(
            F.sequence(F.element_at(prev, j + 1) + 1, e["idx"]),
            lambda z: F.when(z == e["idx"], e["n"]).otherwise(F.lit(0).cast("bigint")),
        ),
    )
    last = F.coalesce(F.try_element_at(idxs, F.lit(-1)), F.lit(-1))
    tail = F.when(
        last < F.lit(size - 1), F.array_repeat(F.lit(0).cast("bigint"), F.lit(size - 1) - last)
    ).otherwise(F.array().cast("array<bigint>"))
    return F.concat(F.flatten(F.concat(blocks, F.array(F.array().cast("array<bigint>")))), tail)


def _count_cells(records: DataFrame, taxonomy: DataFrame, names: list[str], binary: bool) -> DataFrame:
    """Cells ``(ID, column_name, answer_count)`` for every ID with any occurrence x ``names``.

    Counts per (ID, column) stand next to each other for every ID (at most one row per column).
    Each of them brings the columns without an answer that follow it, as a run of numbers;
    the first one also brings those before it.
    """
    spark = records.sparkSession
    schema = "ID string, column_name string, answer_count bigint"
    if not names:
        return spark.createDataFrame([], schema)
    # Taxonomy rows outside of ``names`` only tell that the ID exists: they count for column -1, which is left out.
    index = usable_taxonomy(taxonomy).join(_names_frame(spark, names, "attribute_column"), "attribute_column", "left")
    index = index.select("survey_value_key", F.coalesce("idx", F.lit(-1)).alias("own"))
    tagged = explode_keys(records.where(F.col("ID").isNotNull())).join(broadcast_if_bounded(index), "survey_value_key").select("ID", "own")
    value = F.lit(1).cast("bigint") if binary else F.count(F.lit(1))
    counted = tagged.groupBy("ID", "own").agg(value.alias("n"))
    near = Window.partitionBy("ID").orderBy("own")
    runs = counted.select(
        "ID", "own", "n", F.when(F.lag("own").over(near).isNull(), F.least("own", F.lit(0))).otherwise(F.col("own")).alias("start"),
        F.coalesce(F.lead("own").over(near) - 1, F.lit(len(names) - 1)).alias("stop"),
    )
    cells = runs.select("ID", "own", "n", F.explode(F.sequence("start", "stop")).alias("idx")).where(F.col("idx") >= 0)
    names_arr = F.array(*[F.lit(n) for n in names])
    return cells.select(
        "ID", F.element_at(names_arr, F.col("idx") + 1).alias("column_name"),
        F.when(F.col("idx") == F.col("own"), F.col("n")).otherwise(F.lit(0).cast("bigint")).alias("answer_count"),
    )


def multi_select_cells(records: DataFrame, taxonomy: DataFrame, names: list[str] | None = None, binary: bool = False) -> DataFrame:
    """Multi-select table cell by cell: ``(ID, column_name, answer_count)``.

    One row per (ID with any known occurrence, observed multi-select column).
    """
    names = collect_catalog(taxonomy, records).multi_select if names is None else names
    return _count_cells(records, taxonomy, names, binary)


def all_attributes_cells(records: DataFrame, taxonomy: DataFrame, names: list[str] | None = None, binary: bool = False) -> DataFrame:
    """All-attributes table cell by cell, every observed column of any type."""
    names = collect_catalog(taxonomy, records).all_attributes if names is None else names
    return _count_cells(records, taxonomy, names, binary)


def multi_select_flags(records: DataFrame, taxonomy: DataFrame, names: list[str] | None = None) -> DataFrame:
    """The documented 0/1 form of the multi-select table, cell by cell."""
    cells = multi_select_cells(records, taxonomy, names, binary=True)
    return cells.select("ID", "column_name", F.col("answer_count").cast("int").alias("flag"))


def attribute_long_counts(records: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Sparse long form: non-zero counts per (ID, AttributeKey, survey_value_key)."""
    occ = occurrences(records, taxonomy).where(F.col("ID").isNotNull())
    return occ.groupBy("ID", "AttributeKey", "survey_value_key").agg(
        F.max("attribute_type").alias("attribute_type"), F.count(F.lit(1)).alias("answer_count")
    )


def constant(value: list, kind: str) -> Column:
    """A list as one constant of the plan, however long it is."""
    return F.from_json(F.lit(json.dumps(value)), kind)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def record_lines(records: DataFrame) -> DataFrame:
    """Distinct non-header lines with their copy count.

    Rows that share ``(delivery_id, line_no)`` are copies of one delivered line,
    so they are parsed once and replicated at the end.
    """
    return (
        drop_header_rows(records)
        .groupBy(*LINE_KEY)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.first("ID").alias("ID"),
            F.first("ATTRIBUTES").alias("ATTRIBUTES"),
            F.first("answered_at").alias("answered_at"),
            F.first("received_at").alias("received_at"),
        )
    )


def line_single_select_answers(records: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Per line and single-select attribute it answers: the first key in list order.

    Returns delivery_id, line_no, AttributeKey, value (a key), position.
    """
    lookup = single_select_lookup(taxonomy)
    lines = record_lines(records)
    return (
        lines.select(*LINE_KEY, F.posexplode(split_keys("ATTRIBUTES")).alias("pos", "survey_value_key"))
        .join(broadcast_if_bounded(lookup), "survey_value_key")
        .groupBy(*LINE_KEY, "AttributeKey")
        .agg(
            F.min_by("survey_value_key", "pos").alias("value"),
            (F.min("pos") + 1).cast("int").alias("position"),
        )
    )


@dataclass(frozen=True)
class AnswerIndex:
    """The taxonomy as numbers, for looking keys up inside a row (collected, taxonomy-bounded).

    ``table`` spreads the keys over small buckets by their hash, since Spark searches a map from
    end to end. It is a constant of the plan, so records are neither joined nor shuffled.
    """

    columns: list[str]
    multi_select: frozenset[int]
    attributes: list[str]
    table: Column
    buckets: int

    def entry(self, key: Column) -> Column:
        """``columns`` (numbers, one for each taxonomy row) and ``attribute`` (if single-select) of a key, or null."""
        bucket = F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")
        return F.try_element_at(F.get(self.table, bucket), key)


def answer_index(taxonomy: DataFrame) -> AnswerIndex:
    usable = usable_taxonomy(taxonomy)
    buckets = 2 * usable.count() + 1
    rows = usable.withColumn("bucket", F.pmod(F.xxhash64("survey_value_key"), F.lit(buckets))).collect()
    columns = sorted({r["attribute_column"] for r in rows})
    single = {}
    for r in rows:
        if r["attribute_type"] == SINGLE_SELECT:
            single[r["survey_value_key"]] = max(r["AttributeKey"], single.get(r["survey_value_key"], ""), key=str.encode)
    attributes = sorted(set(single.values()))
    number, attribute = {c: i for i, c in enumerate(columns)}, {a: i for i, a in enumerate(attributes)}
    table: list[dict] = [{} for _ in range(buckets)]
    for r in rows:
        key = r["survey_value_key"]
        entry = table[r["bucket"]].setdefault(key, {"columns": [], "attribute": attribute.get(single.get(key))})
        entry["columns"].append(number[r["attribute_column"]])
    multi = frozenset(number[r["attribute_column"]] for r in rows if r["attribute_type"] == MULTI_SELECT)
    entries = constant(table, "array<map<string,struct<columns:array<int>,attribute:int>>>")
    return AnswerIndex(columns, multi, attributes, entries, buckets)


def parse_answers(records: DataFrame, index: AnswerIndex) -> DataFrame:
    """Non-header ``records`` with all that the attribute tables need to know of their keys.

    ``hits`` are the numbers of the columns that the keys count for, repeats included;
    ``answers`` maps a single-select attribute's number to the chosen key, the first in the list.
    """
    entries = F.transform(split_keys("ATTRIBUTES"), lambda k, i: F.struct(index.entry(k).alias("entry"), i.alias("place"), k.alias("key")))
    known = F.coalesce(F.filter(entries, lambda e: e["entry"].isNotNull()), F.array())

    def first_of_each(found: Column) -> Column:
        chosen = F.filter(found, lambda e, i: (i == 0) | (F.get(found, i - 1)["attribute"] != e["attribute"]))
        return F.map_from_entries(F.transform(chosen, lambda e: F.struct(e["attribute"], e["key"])))

    parsed = drop_header_rows(records).withColumn("known", known)
    single = F.transform(F.filter("known", lambda e: e["entry"]["attribute"].isNotNull()), lambda e: F.struct(e["entry"]["attribute"].alias("attribute"), e["place"].alias("place"), e["key"].alias("key")))
    answers = F.element_at(F.transform(F.array(F.array_sort(single)), first_of_each), 1)
    return parsed.withColumn("hits", F.flatten(F.transform("known", lambda e: e["entry"]["columns"]))).withColumn("answers", answers).drop("known")


def single_select_cells(records: DataFrame, taxonomy: DataFrame, attributes: list[str] | None = None) -> DataFrame:
    """Single-select table cell by cell: one row per (record row, observed attribute).

    Copies of a line stay separate rows; null IDs are kept.
    """
    attributes = collect_catalog(taxonomy, records).single_select if attributes is None else attributes
    index = answer_index(taxonomy)
    numbers = {a: i for i, a in enumerate(index.attributes)}
    wanted = F.array(*[F.struct(F.lit(a).alias("name"), F.lit(numbers.get(a, -1)).alias("number")) for a in attributes])
    wanted = wanted.cast("array<struct<name:string,number:int>>")
    cells = parse_answers(records, index).select("ID", *LINE_KEY, "answered_at", "received_at", "answers", F.explode(wanted).alias("wanted"))
    return cells.select(
        "ID", *LINE_KEY, "answered_at", "received_at", F.col("wanted.name").alias("AttributeKey"),
        F.try_element_at("answers", F.col("wanted.number")).alias("value"),
    )


def dedupe_column_names(names: list[str], reserved: list[str]) -> list[str]:
    """Output names that stay distinct ignoring case.

    A name equal, ignoring case, to a reserved column or an earlier name gets
    the smallest free suffix ``_2``, ``_3``, ...
    """
    taken = {r.lower() for r in reserved}
    out = []
    for n in names:
        candidate, k = n, 1
        while candidate.lower() in taken:
            k += 1
            candidate = f"{n}_{k}"
        taken.add(candidate.lower())
        out.append(candidate)
    return out


def single_select_wide(parsed: DataFrame, index: AnswerIndex, attributes: list[int]) -> DataFrame:
    """The wide single-select table of :func:`parse_answers`: record columns plus one string per attribute."""
    base = [c for c in parsed.columns if c not in ("ATTRIBUTES", "hits", "answers")]
    names = dedupe_column_names([index.attributes[i] for i in attributes], base)
    return parsed.selectExpr(*map(_quoted, base), *[f"try_element_at(answers, {i}) AS {_quoted(n)}" for i, n in zip(attributes, names)])


def counts_per_id(parsed: DataFrame) -> DataFrame:
    """Per non-null ID with any known answer: ``counts``, a sorted ``array<struct<idx, n>>`` over column numbers.

    Occurrences are counted per (ID, column) with map-side partial aggregation first, so a hot
    ID reaches the second step as at most one row per column.
    """
    hits = parsed.where(F.col("ID").isNotNull()).select("ID", F.explode("hits").alias("idx"))
    counted = hits.groupBy("ID", "idx").agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy("ID").agg(F.array_sort(F.collect_list(F.struct("idx", "n"))).alias("counts"))


def delivery_changes(records: DataFrame, index: AnswerIndex, pair: tuple[int, int] | None = None) -> DataFrame:
    """Per delivery, ID and column, how the count differs from that of the delivery before.

    Deliveries follow each other by their latest ``received_at``, then by id; ``pair`` names an
    earlier and a later one to compare instead. Every count enters twice, as the new one of its own delivery and
    as the old one of the next, so one aggregation compares all deliveries.
    """
    if pair:
        follows = records.sparkSession.createDataFrame([pair], "previous_delivery_id bigint, delivery_id bigint")
    else:
        # One row per delivery: few enough to be put in order in one task.
        latest = records.groupBy("delivery_id").agg(F.max("received_at").alias("latest"))
        before = F.lag("delivery_id").over(Window.orderBy("latest", "delivery_id"))
        follows = latest.select(before.alias("previous_delivery_id"), "delivery_id").where("previous_delivery_id is not null")
    follows = cut_lineage(follows)
    hits = parse_answers(records, index).where(F.col("ID").isNotNull()).select("delivery_id", "ID", F.explode("hits").alias("idx"))
    counts = hits.groupBy("delivery_id", "ID", "idx").agg(F.count(F.lit(1)).alias("n"))
    roles = follows.select(F.col("delivery_id").alias("of"), F.lit(1).alias("new"), "*").union(
        follows.select(F.col("previous_delivery_id").alias("of"), F.lit(0).alias("new"), "*")
    ).groupBy("of").agg(F.collect_list(F.struct("new", "delivery_id", "previous_delivery_id")).alias("roles"))
    signed = counts.join(broadcast_if_bounded(roles), F.col("delivery_id") == F.col("of")).select("ID", "idx", "n", F.inline("roles"))
    key = ["delivery_id", "previous_delivery_id", "ID", "idx"]
    both = signed.groupBy(*key).agg(F.sum(F.col("n") * (1 - F.col("new"))).alias("old_count"), F.sum(F.col("n") * F.col("new")).alias("new_count"))
    names = constant(index.columns, "array<string>")
    return both.where("old_count <> new_count").select(
        "delivery_id", "previous_delivery_id", "ID", F.element_at(names, F.col("idx") + 1).alias("column_name"),
        "old_count", "new_count", (F.col("new_count") - F.col("old_count")).alias("change"),
    )


def count_wide(counts: DataFrame, index: AnswerIndex, columns: list[int], binary: bool = False) -> DataFrame:
    """A wide count table of :func:`counts_per_id`: ID plus one bigint column for each of ``columns``."""
    names = dedupe_column_names([index.columns[i] for i in columns], ["ID"])
    place = {c: i for i, c in enumerate(columns)}
    places = constant([place.get(i, -1) for i in range(len(index.columns))], "array<int>")
    own = F.transform("counts", lambda e: F.struct(F.element_at(places, e["idx"] + 1).alias("idx"), (F.least(e["n"], F.lit(1)) if binary else e["n"]).cast("bigint").alias("n")))
    dense = counts.select("ID", F.filter(own, lambda e: e["idx"] >= 0).alias("own")).select("ID", dense_from_sparse("own", len(columns)).alias("cells"))
    return dense.selectExpr("ID", *[f"cells[{i}] AS {_quoted(n)}" for i, n in enumerate(names)])


def align_columns(wide: DataFrame, columns: list[str]) -> DataFrame:
    """Project to ID and ``columns``; missing columns and null cells become 0."""
    present = {c.lower(): _quoted(c) for c in wide.columns}
    return wide.selectExpr("ID", *[f"CAST(coalesce({present.get(c.lower(), 0)}, 0) AS bigint) AS {_quoted(c)}" for c in columns])

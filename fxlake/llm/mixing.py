"""Mixing sources to target weights by repeating and leaving out whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxlake.llm.storage import stored, unused_name
from fxlake.operators.lookups import bounded_broadcast

WEIGHTS = (5, 2, 1)
# Words of the mix over words of all documents, and most copies of a document.
MIX_SHARE = 1.5
MOST_COPIES = 2
# Documents that one reduction step rounds together.
GROUP_ROWS = 64
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sized: DataFrame, weights: tuple[int, ...], share: float, most: int) -> DataFrame:
    """``source, source_size, documents, target`` for ``sized`` (``source, size``).

    Sources in code point order, null last, take the weights in turn.  The mix of
    ``share`` times all words is dealt by weight; a source gets ``most`` times its size at
    most, and what it cannot take goes to the others by weight.  Only the table of sources
    is ordered, never the documents.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.get(F.array(*map(F.lit, weights)), (place - 1) % len(weights)).cast("double")
    # Sources fill up in order of limit / weight.  Until the first that does not, what is
    # left per unit of weight is at least that ratio.
    limit = most * F.col("source_size")
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    rated = sizes.withColumn("weight", weight).withColumn("level", left / F.sum("weight").over(onwards))
    partial = F.max(F.when(F.col("level") * F.col("weight") < limit, F.col("level"))).over(everything)
    return rated.withColumn("common", partial).select(
        "source",
        "source_size",
        "documents",
        F.when(F.col("level") * F.col("weight") < limit, F.col("common") * F.col("weight")).otherwise(limit).cast("double").alias("target"),
    )


def _draw(a: Column, b: Column) -> Column:
    """An even draw from 0 to 1 that depends on the two documents only."""
    return F.pmod(F.xxhash64(a["id"], b["id"], F.lit("mix")), F.lit(1 << 40)) / float(1 << 40)


def _pair(state: Column, b: Column) -> Column:
    """Moves words between the open document of ``state`` and ``b`` until one of them has
    a whole number of copies; that one is settled and the other stays open.

    Raising ``a`` lowers ``b`` by as many words, or the reverse, with chances that keep
    both expectations.
    """
    a = state["open"]
    ratio = b["size"] / a["size"]
    room_up, room_down = b["rest"] * ratio, (1 - b["rest"]) * ratio
    up, down = F.least(1 - a["rest"], room_up), F.least(a["rest"], room_down)
    raised = F.coalesce(_draw(a, b) * (up + down) < down, F.lit(True)) | (down + up == 0)
    a_settles = F.when(raised, 1 - a["rest"] <= room_up).otherwise(a["rest"] <= room_down)
    a_rest = F.when(raised, a["rest"] + up).otherwise(a["rest"] - down)
    b_rest = F.when(raised, b["rest"] - up / ratio).otherwise(b["rest"] + down / ratio)

    def changed(item: Column, rest: Column) -> Column:
        return F.struct(item["size"].alias("size"), item["id"].alias("id"), item["whole"].alias("whole"), F.greatest(F.least(rest, F.lit(1.0)), F.lit(0.0)).alias("rest"))

    settled = F.when(a_settles, changed(a, raised.cast("double"))).otherwise(changed(b, 1 - raised.cast("double")))
    return F.struct(
        F.when(a_settles, changed(b, b_rest)).otherwise(changed(a, a_rest)).alias("open"),
        F.concat(state["settled"], F.array(settled)).alias("settled"),
    )


def _rounded(open_rows: DataFrame, groups: int) -> DataFrame:
    """Copies of all documents of ``open_rows`` (``source, groups, slot, item``), rounded in
    a tree: each step leaves one open document in a group, and the open ones of
    ``GROUP_ROWS`` groups meet in the next."""
    settled = None
    while True:
        start = F.struct(F.col("items")[0].alias("open"), F.slice("items", 1, 0).alias("settled"))
        step = stored(
            open_rows.groupBy("source", "slot")
            .agg(F.array_sort(F.collect_list("item")).alias("items"))
            .select("source", "slot", F.aggregate(F.slice("items", 2, F.size("items")), start, _pair).alias("state")),
            "mix",
        )
        done = step.select("source", F.explode("state.settled").alias("item"))
        settled = done if settled is None else settled.unionAll(done)
        last = step.select("source", F.floor(F.col("slot") / GROUP_ROWS).alias("slot"), F.col("state.open").alias("item"))
        if groups <= 1:
            return settled.unionAll(last.select("source", "item")).select(
                "source", "item.id", "item.size", (F.col("item.whole") + F.round("item.rest")).cast("bigint").alias("copies")
            )
        open_rows, groups = last, -(-groups // GROUP_ROWS)


def document_copies(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    share: float = MIX_SHARE,
    most: int = MOST_COPIES,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often the mix takes each document: ``<id_col>, source, size, source_size, target,
    copies``, one row per row of ``docs``.

    ``size`` counts words.  Every document of a source is expected ``target / source_size``
    times, and gets that number rounded up or down.  Rounding moves words between pairs of
    documents, so a source's words meet its target up to half its last open document.
    Reruns agree, as draws depend on the ids.

    A null or empty text has size 0 and is not taken.  Null sources are a source of their
    own; rows with null or repeated ids are rounded one by one.  Other columns are ignored.
    """
    sized = stored(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        ),
        "sizes",
    )
    targets = stored(source_targets(sized, weights, share, most), "targets")
    dealt = sized.alias("d").join(
        bounded_broadcast(targets).alias("t"), F.expr("d.source <=> t.source")
    ).select("id", "d.source", "size", "source_size", "target", "documents")
    expected = F.when(F.col("size") > 0, F.col("target") / F.greatest("source_size", F.lit(1))).otherwise(F.lit(0.0))
    item = F.struct(
        F.col("size").cast("double").alias("size"),
        "id",
        F.floor(expected).cast("double").alias("whole"),
        (expected - F.floor(expected)).alias("rest"),
    )
    slots = F.ceil(F.col("documents") / GROUP_ROWS)
    # Equal rows are numbered, so that they spread over the slots like any others.
    numbered = dealt.groupBy(*dealt.columns).count().withColumn("repeat", F.explode(F.sequence(F.lit(1).cast("bigint"), "count")))
    slot = F.pmod(F.xxhash64("id", "size", "repeat"), slots)
    rows = numbered.select("source", slot.alias("slot"), item.alias("item"))
    most_documents = targets.agg(F.max("documents")).first()[0] or 0
    rounded = _rounded(rows.where("item.rest > 0"), -(-most_documents // GROUP_ROWS))
    fixed = rows.where("item.rest = 0").select("source", "item.id", "item.size", F.col("item.whole").cast("bigint").alias("copies"))
    return (
        rounded.unionAll(fixed).alias("r")
        .join(bounded_broadcast(targets).alias("t"), F.expr("r.source <=> t.source"))
        .select(F.col("id").alias(id_col), F.col("r.source").alias("source"), F.col("size").cast("bigint").alias("size"), "source_size", "target", "copies")
    )


def mix_documents(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with each row as often as the mix takes it; the settings are those of
    ``document_copies``.  Rows that share a ``doc_id`` all get the most copies that one of
    them drew."""
    copies = (
        document_copies(docs, **settings).groupBy("doc_id").agg(F.max("copies").cast("int").alias("copies")).where("copies > 0")
    )
    taken = docs.alias("d").join(copies.alias("c"), F.expr("d.doc_id <=> c.doc_id"))
    number = unused_name(docs, "copy_number")
    return taken.select("d.*", F.explode(F.array_repeat(F.lit(0), F.col("c.copies"))).alias(number)).drop(number)

"""How far the wording of each source lies from the other sources of its language.

Tasks count terms in Arrow: texts are lower-cased, split, dictionary-encoded and
grouped, and only partial counts leave a task. The counts of one term over all
sources of a language form one row. Rows are dealt into shards, and each shard
compares the sources column by column. All arithmetic is on whole numbers, so
results don't depend on how the rows are dealt.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortmart.llm.text import blocks
from cohortmart.session import ensure_checkpoint_dir

#: What stands between terms: everything in ASCII but letters.
BETWEEN = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Shares are whole numbers of this many parts.
PARTS = 1_000_000_000
#: Partial counts that a task gathers before it passes them on.
GATHERED = 250_000
#: Numbers (terms times sources) that one shard compares at once.
SHARD = 1_000_000


def _block_counts(batch: pa.RecordBatch, groups: dict[tuple[str, str], int]) -> pa.Table:
    """group, term, n and docs of one block; the empty term counts the documents of a group."""
    lang, source, text = batch.columns
    at = pa.array([groups.setdefault(pair, len(groups)) for pair in zip(lang.to_pylist(), source.to_pylist())], pa.int32())
    whole = pa.concat_arrays([text.cast(pa.large_string())])  # a copy: ascii_lower misreads slices of longer arrays
    split = pc.split_pattern_regex(pc.ascii_lower(whole), BETWEEN)
    found = pa.table({"doc": pc.list_parent_indices(split), "term": pc.list_flatten(split)}).filter(pc.field("term") != "")
    coded = pa.concat_arrays(found["term"].chunks).dictionary_encode() if len(found) else pa.array([], pa.large_string()).dictionary_encode()
    by_doc = pa.table({"doc": found["doc"], "code": coded.indices}).group_by(["doc", "code"], use_threads=False).aggregate([([], "count_all")])
    by_doc = pa.table({"group": at.take(by_doc["doc"]), "code": by_doc["code"], "n": by_doc["count_all"]})
    summed = by_doc.group_by(["group", "code"], use_threads=False).aggregate([("n", "sum"), ([], "count_all")])
    terms = pa.table({"group": summed["group"], "term": coded.dictionary.take(summed["code"]), "n": summed["n_sum"], "docs": summed["count_all"]})
    held = pa.table({"group": at}).group_by("group", use_threads=False).aggregate([([], "count_all")])
    empty = pa.array([""] * len(held), pa.large_string())
    return pa.concat_tables([terms, pa.table({"group": held["group"], "term": empty, "n": held["count_all"], "docs": held["count_all"]})])


def term_counts(documents: DataFrame) -> DataFrame:
    """lang, source, term, its occurrences n and the documents docs that hold it.

    The empty term stands for the group itself and counts its documents.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple[str, str], int] = {}
        waiting: list[pa.Table] = []

        def merged() -> pa.Table:
            every = pa.concat_tables(waiting).group_by(["group", "term"], use_threads=False)
            return every.aggregate([("n", "sum"), ("docs", "sum")]).rename_columns(["group", "term", "n", "docs"])

        def named(counts: pa.Table) -> Iterator[pa.RecordBatch]:
            lang, source = (pa.array(names, pa.string()) for names in zip(*groups))
            columns = [lang.take(counts["group"]), source.take(counts["group"]), counts["term"].cast(pa.string()), counts["n"], counts["docs"]]
            yield from pa.table(columns, ["lang", "source", "term", "n", "docs"]).to_batches(max_chunksize=50_000)

        for batch in blocks(batches):
            waiting.append(_block_counts(batch, groups))
            if sum(map(len, waiting)) > 2 * GATHERED:
                waiting = [merged()]
                if len(waiting[0]) > GATHERED:
                    yield from named(waiting.pop())
        if waiting:
            yield from named(merged())

    texts = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    partial = texts.mapInArrow(run, "lang string, source string, term string, n long, docs long")
    # One shuffle serves this grouping and the later one by term.
    return partial.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def shares(counts: np.ndarray, total: np.ndarray, n_terms: int) -> np.ndarray:
    """1 + floor(PARTS * (count + 2) / (total + 2 * n_terms)), by long division so that nothing overflows."""
    whole, rest = np.divmod(counts + 2, total + 2 * n_terms)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total + 2 * n_terms)
        whole = whole * 1000 + digits
    return whole + 1


def gaps(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """floor((p - q)^2 / (p + q))"""
    return (p - q) ** 2 // (p + q)


def _compare(terms: pa.Table, groups: pa.Table, best: int) -> pa.Table:
    """One shard: partial sums for all pairs of sources, and each source's ``best`` terms."""
    groups = groups.sort_by("source")
    names, total = groups["source"].to_pylist(), groups["total"].to_numpy()
    lang, n_terms = groups["lang"][0].as_py(), groups["n_terms"][0].as_py()
    rows, sums = [], np.zeros((len(names), len(names)), np.int64)
    if len(terms):
        held = terms["by_source"].combine_chunks()
        counts = np.zeros((len(terms), len(names)), np.int64)
        flat = pc.list_flatten(held)
        column = pc.index_in(flat.field("source"), pa.array(names, pa.string())).to_numpy(zero_copy_only=False)
        counts[pc.list_parent_indices(held).to_numpy(), column] = flat.field("n").to_numpy()
        p = shares(counts, total, n_terms)
        q = shares(counts.sum(axis=1), np.int64(total.sum()), n_terms)
        words = np.array([w.encode("utf-8") for w in terms["term"].to_pylist()], object)
        for k, name in enumerate(names):
            sums[k] = gaps(p, p[:, k : k + 1]).sum(axis=0)
            above = np.flatnonzero((counts[:, k] > 0) & (p[:, k] > q))
            value = gaps(p[above, k], q[above])
            if len(above) > best:  # all that can be among the best, ties included
                near = value >= np.partition(value, -best)[-best]
                above, value = above[near], value[near]
            first = sorted(zip((-value).tolist(), words[above].tolist()))[:best]
            rows += [(lang, name, "term", word.decode("utf-8"), -v) for v, word in first]
    rows += [(lang, a, "pair", b, int(sums[i, j])) for i, a in enumerate(names) for j, b in enumerate(names) if i != j]
    kinds = [("lang", pa.string()), ("source", pa.string()), ("part", pa.string()), ("item", pa.string()), ("value", pa.int64())]
    return pa.Table.from_pylist([dict(zip((k for k, _ in kinds), row)) for row in rows], pa.schema(kinds))


def source_divergence(documents: DataFrame, least_docs: int = 10, best: int = 10) -> DataFrame:
    """Compare the word shares of every (lang, source) group.

    A language keeps the terms that stand in at least ``least_docs`` of its
    documents. Rows lang, source, part, item, value, rank: part ``pair`` gives
    the divergence from every other source of the language, part ``term`` the
    ``best`` terms that the source uses more than its language does. Null lang,
    source and text count as empty; repeated rows count each time; a group
    without terms is compared by its smoothed shares; no documents give no rows.
    Other columns are left out.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    by_term = term_counts(documents).groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("by_source")
    )
    kept = by_term.where((F.col("term") == "") | (F.col("docs") >= least_docs)).drop("docs").checkpoint()
    # The row of the empty term names every source of its language.
    each = kept.select("lang", "term", F.explode("by_source").alias("at"))
    groups = each.groupBy("lang", "at.source").agg(F.sum(F.when(F.col("term") == "", 0).otherwise(F.col("at.n"))).alias("total"))
    sizes = kept.groupBy("lang").agg((F.count(F.lit(1)) - 1).alias("n_terms"), F.max(F.size("by_source")).alias("sources"))
    shards = 1 + (sizes.agg(F.max(F.col("n_terms") * F.col("sources"))).first()[0] or 0) // SHARD
    dealt = kept.where("term <> ''").select("lang", F.pmod(F.xxhash64("term"), F.lit(shards)).cast("int").alias("shard"), "term", "by_source")
    each_shard = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")
    every = groups.join(sizes, "lang").select("lang", each_shard, "source", "total", "n_terms").toDF("lang", "shard", "source", "total", "n_terms")
    found = dealt.groupBy("lang", "shard").cogroup(every.groupBy("lang", "shard")).applyInArrow(
        lambda terms, sources: _compare(terms, sources, best), "lang string, source string, part string, item string, value long"
    )
    summed = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return summed.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= best))

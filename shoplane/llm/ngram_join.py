"""Exact n-gram Jaccard self-join by token-combination prefixes.

A document's tokens are the 64-bit hashes of its distinct word n-grams, ordered
from rare to frequent. Two sets that are similar enough share a token in their
prefixes; prefixes that run into frequent tokens are extended and share a
combination of two. The steps:

1. Tokens go to the task that counts them, packed in blocks; only tokens that
   other texts have come back. Texts with too many tokens of their own have no
   partner and leave here, which is nearly all of a corpus.
2. The others index the tokens and combinations of their prefixes. All texts
   under one key meet at the smallest of them, so a key costs a row for each
   text and never a row for each pair.
3. Each meeting is verified on the full sets. Texts that are linked already are
   not compared again. Large meetings are split into pairs of blocks.

Equal sets are one text throughout. Hashes of different n-grams are taken to
differ (48 bits inside a pair of texts).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplane.llm.graph import connected_components
from shoplane.llm.rows import free_name, numbered
from shoplane.llm.text import Texts, mix, slices, span_hashes, spread, window_hashes, word_spans
from shoplane.session import run_dir

#: Tokens in at least 2**6 texts are frequent: prefixes index combinations of two of them.
FREQUENT = 6
#: The class of tokens in this share of all texts, as found in a sample: they are never shuffled to be counted.
COMMON, COMMON_SHARE, COMMON_SAMPLE = 99, 0.02, 2_000
#: Where that share is more texts than this, tokens in about this many texts are common too, found in a larger sample.
COMMON_TEXTS = 5_000_000
#: Tokens that one task counts, about.
BUCKET_TOKENS = 16_000_000
#: Tokens that one verifying task compares, about.
BLOCK_TOKENS = 4_000_000
_TOKEN_BYTES = 6
_MASK = np.uint64((1 << 8 * _TOKEN_BYTES) - 1)


def _packed(tokens: np.ndarray) -> bytes:
    return np.ascontiguousarray(tokens.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_TOKEN_BYTES]).tobytes()


def _unpacked(raw: bytes) -> np.ndarray:
    out = np.zeros((len(raw) // _TOKEN_BYTES, 8), dtype=np.uint8)
    out[:, :_TOKEN_BYTES] = np.frombuffer(raw, dtype=np.uint8).reshape(-1, _TOKEN_BYTES)
    return out.reshape(-1).view("<u8")


def token_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram tokens of all texts, and where each text's begin.

    A text with fewer words than ``width`` has its whole sequence as one token,
    a text without words none.
    """
    starts, stops, bounds = word_spans(texts)
    hashes = span_hashes(texts.data, starts, stops, lower=True)
    whole = window_hashes(hashes, width)
    sets = []
    for a, b in zip(bounds.tolist(), bounds[1:].tolist(), strict=False):
        tokens = whole[a : b - width + 1] if b - a >= width else window_hashes(hashes[a:b], b - a)[: b - a > 0]
        sets.append(np.unique(tokens & _MASK))
    sizes = np.fromiter(map(len, sets), dtype=np.int64, count=len(sets))
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.concatenate(([0], np.cumsum(sizes)))


def _survey(docs: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """Tokens that a large share of texts have, and about how many tokens all texts have, from a sample.

    There are at most as many common tokens as the mean set size over the share.
    """
    total = docs.count()
    share = min(COMMON_SHARE, COMMON_TEXTS / max(total, 1))
    rows = COMMON_SAMPLE * COMMON_SHARE / share
    fraction = min(1.0, rows / max(total, 1))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array(token_sets(texts, width)[0].view(np.int64))], names=["token"])

    counts = docs.select("text").sample(fraction, seed=11).mapInArrow(work, "token long").groupBy("token").count()
    often = F.col("count") >= max(8, share * min(total, rows))
    tokens, found = counts.agg(F.sum("count"), F.collect_list(F.when(often, F.col("token")))).first()
    return np.array(sorted(found), dtype=np.int64).view(np.uint64), int((tokens or 0) / fraction)


_ASK = "bucket int, doc_id long, text_key long, n long, common binary, keys binary, counts binary, tokens binary"


def _requests(width: int, common: np.ndarray, buckets: int):
    """Per row its id, text key (hash of its set), set size and common tokens; and the other tokens by bucket."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for texts in slices(batch.column(1)):
                tokens, bounds = token_sets(texts, width)
                sizes = np.diff(bounds)
                sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(tokens), dtype=np.uint64)))[bounds]
                keys = mix(np.diff(sums) + sizes.astype(np.uint64))
                text = np.repeat(np.arange(len(sizes)), sizes)
                often = np.isin(tokens, common)
                at = np.concatenate(([0], np.cumsum(often)))[bounds]
                frequent = tokens[often]
                ids = batch.column(0).slice(texts.first, texts.last - texts.first)
                # Rows only pass through a bucket; copies of one text are dealt over all of them.
                dealt = mix(keys ^ mix(pc.fill_null(ids, 0).to_numpy().view(np.uint64))) % np.uint64(buckets)
                count = len(sizes)
                none = pa.nulls(count, pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(dealt.astype(np.int32)), ids, pa.array(keys.view(np.int64)), pa.array(sizes),
                     pa.array([_packed(frequent[a:b]) for a, b in zip(at, at[1:], strict=False)], pa.binary()), none, none, none],
                    names=names,
                )
                # Only the first of equal texts asks.
                if len(seen) > 2_000_000:
                    seen.clear()
                fresh = np.zeros(count, dtype=bool)
                for i, key in enumerate(keys.tolist()):
                    fresh[i] = key not in seen
                    seen.add(key)
                ask = ~often & fresh[text]
                tokens, text = tokens[ask], text[ask]
                bucket = (tokens % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                tokens, text, bucket = tokens[order], text[order], bucket[order]
                cuts = np.searchsorted(bucket, np.arange(buckets + 1))
                rows = []
                for b in np.flatnonzero(np.diff(cuts)).tolist():
                    own = text[cuts[b] : cuts[b + 1]]
                    first = np.flatnonzero(np.diff(own, prepend=-1))
                    counts = np.diff(first, append=len(own)).astype("<u4")
                    rows.append((b, keys[own[first]].tobytes(), counts.tobytes(), _packed(tokens[cuts[b] : cuts[b + 1]])))
                if rows:
                    empty = [pa.nulls(len(rows), t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.binary())]
                    made = [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int32(), *[pa.binary()] * 3))]
                    yield pa.RecordBatch.from_arrays([made[0], *empty, *made[1:]], names=names)

    names = [part.split()[0] for part in _ASK.split(", ")]
    return work


def _blocks(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The text key of every token, and the tokens, of packed rows."""
    keys, tokens = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
    for k, c, t in zip(*(table.column(n).to_pylist() for n in ("keys", "counts", "tokens")), strict=True):
        if t is not None:
            keys.append(np.repeat(np.frombuffer(k, np.uint64), np.frombuffer(c, "<u4")))
            tokens.append(_unpacked(t))
    return np.concatenate(keys), np.concatenate(tokens)


def _shared(buckets: int):
    """Answer a bucket: the tokens that two texts or more have, with their frequency class, by text key."""

    def work(table: pa.Table) -> pa.Table:
        keys, tokens = _blocks(table)
        order = np.lexsort((keys, tokens))
        keys, tokens = keys[order], tokens[order]
        new = np.ones(len(tokens), dtype=bool)  # one row for each text and token
        new[1:] = (tokens[1:] != tokens[:-1]) | (keys[1:] != keys[:-1])
        keys, tokens = keys[new], tokens[new]
        first = np.flatnonzero(np.diff(tokens, prepend=~tokens[:1]))
        texts = np.diff(first, append=len(tokens))
        level = np.repeat(np.ceil(np.log2(np.maximum(texts, 1))).astype(np.uint8), texts)
        several = level > 0
        keys, tokens, level = keys[several], tokens[several], level[several]
        target = (keys % np.uint64(buckets)).astype(np.int64)
        order = np.lexsort((keys, target))
        keys, tokens, level, target = keys[order], tokens[order], level[order], target[order]
        cuts = np.searchsorted(target, np.arange(buckets + 1))
        rows = []
        for b in np.flatnonzero(np.diff(cuts)).tolist():
            part = slice(cuts[b], cuts[b + 1])
            own = keys[part]
            first = np.flatnonzero(np.diff(own, prepend=~own[:1]))
            counts = np.diff(first, append=len(own)).astype("<u4")
            rows.append((b, own[first].tobytes(), counts.tobytes(), _packed(tokens[part]), level[part].tobytes()))
        passed = table.filter(pc.is_valid(table.column("text_key"))).select(["bucket", "doc_id", "text_key", "n", "common"])
        blank = pa.nulls(len(passed), pa.binary())
        for name in ("keys", "counts", "tokens", "levels"):
            passed = passed.append_column(name, blank)
        made = [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int32(), *[pa.binary()] * 4))]
        empty = [pa.nulls(len(rows), t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.binary())]
        return pa.concat_tables([passed, pa.table([made[0], *empty, *made[1:]], names=passed.column_names)])

    return work


def combination_parts(size: int) -> int:
    """Parts that frequent tokens are dealt into for a set of ``size``: a power of two, four tokens a part or more."""
    return 1 << max(0, (size // 4).bit_length() - 1)


def signatures(
    tokens: np.ndarray, level: np.ndarray, size: int, percent: int, frequent_level: int = FREQUENT
) -> np.ndarray | None:
    """Index keys of a set of ``size`` tokens, of which ``tokens`` are in other texts too; ``None``: it has no partner.

    A partner misses at most ``size - ceil(size * percent / 100)`` of the
    tokens. A prefix is long enough once that many misses can't break all its
    keys: a rare token is broken by one miss, the combinations of m frequent
    tokens of one part by m - 1. The number of parts depends on the size, so a
    set is indexed for every number that a partner may have.
    """
    misses = size + (-size * percent // 100)
    need = misses + 1 - (size - len(tokens))  # tokens of its own come first and are always missed
    if need <= 0 or size < 2:
        return None
    rare = level < frequent_level
    singles = tokens[rare][np.lexsort((tokens[rare], level[rare]))][:need]
    keys = [mix(singles)]
    need -= len(singles)
    if need > 0:
        frequent = tokens[~rare]
        least, most = -(-size * percent // 100), size * 100 // percent
        for parts in sorted({combination_parts(s) for s in (least, size, most)}):
            part = mix(frequent ^ np.uint64(parts)) % np.uint64(parts)
            order = np.lexsort((frequent, part))
            own, part = frequent[order], part[order]
            new = np.diff(part, prepend=~part[:1]) != 0
            worth = np.cumsum(~new)  # the first token of a part makes no combination
            stop = int(np.searchsorted(worth, need)) + 1
            own, begins = own[:stop], np.flatnonzero(new[:stop])
            for a, b in zip(begins, [*begins[1:], len(own)], strict=True):
                i, j = np.triu_indices(b - a, 1)
                keys.append(mix(mix(own[a + i]) + own[a + j] * np.uint64(3) + np.uint64(parts)))
    return np.unique(np.concatenate(keys))


def _index(percent: int, frequent_level: int):
    """Texts that may have partners: their shared tokens and index keys."""

    def work(answers: pa.Table, texts: pa.Table) -> pa.Table:
        keys, tokens = _blocks(answers)
        level = np.frombuffer(b"".join(x for x in answers.column("levels").to_pylist() if x), dtype=np.uint8)
        order = np.argsort(keys, kind="stable")
        keys, tokens, level = keys[order], tokens[order], level[order]
        rows = []
        names = ("text_key", "n", "common")
        for key, size, common in zip(*(texts.column(n).to_pylist() for n in names), strict=True):
            a, b = (np.searchsorted(keys, np.uint64(key % (1 << 64)), side) for side in ("left", "right"))
            often = _unpacked(common)
            own = np.concatenate((tokens[a:b], often))
            levels = np.concatenate((level[a:b], np.full(len(often), COMMON, dtype=np.uint8)))
            found = signatures(own, levels, size, percent, frequent_level)
            if found is not None:
                rows.append((key, size, _packed(np.sort(own)), found.view(np.int64)))
        types = (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()))
        return pa.table([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=["text_key", "n", "tokens", "index"])

    return work


def link_sets(sets: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """For every set the first set of its component, where sets with enough of their union in common are linked.

    ``sets`` hold the tokens that can be shared, ``sizes`` count all. A set is
    compared, through the texts under its tokens, with those that no component
    has yet.
    """
    count = len(sets)
    lengths = np.fromiter(map(len, sets), dtype=np.int64, count=count)
    bounds = np.concatenate(([0], np.cumsum(lengths)))
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(count), lengths)
    free = np.ones(count, dtype=bool)
    root = np.arange(count)

    def postings() -> tuple[np.ndarray, np.ndarray]:
        left = np.flatnonzero(free[owner])
        left = left[np.argsort(token[left], kind="stable")]
        return owner[left], np.searchsorted(token[left], np.arange(len(token) + 1 if len(token) else 1))

    texts, begins = postings()
    known = count
    for start in range(count):
        if not free[start]:
            continue
        free[start] = False
        queue = [start]
        while queue:
            at = queue.pop()
            if 2 * free.sum() < known:  # drop what is linked from the lists
                texts, begins = postings()
                known = int(free.sum())
            own = token[bounds[at] : bounds[at + 1]]
            meet = texts[spread(begins[own], begins[own + 1] - begins[own])]
            common = np.bincount(meet[free[meet]], minlength=count)
            union = sizes + sizes[at] - common
            linked = np.flatnonzero((common > 0) & (100 * common >= percent * union))
            free[linked] = False
            root[linked] = start
            queue += linked.tolist()
    return root


def _verify(percent: int):
    """Links of a meeting: from the first text of every component to its others."""

    def work(table: pa.Table) -> pa.Table:
        table = table.sort_by("text_key")
        keys = table.column("text_key").to_numpy()
        sets = [_unpacked(x) for x in table.column("tokens").to_pylist()]
        root = link_sets(sets, table.column("n").to_numpy(), percent)
        others = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": keys[root[others]], "b": keys[others]})

    return work


def ngram_join(
    docs: DataFrame, *, width: int = 5, percent: int = 75, frequent_level: int = FREQUENT,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Link documents whose sets of word n-grams have ``percent`` of their union in common, and find the components.

    Words are lower-cased (A-Z) and split at white space. One row per row of
    ``docs``: id (long), ``n_shingles`` (set size) and ``component_id``, the
    smallest id that links lead to. Tokens in ``2**frequent_level`` texts or more are
    indexed in combinations, which changes the work but not the result. Null and empty texts are linked with
    nothing. Repeated rows are in one component; rows without an id take part
    and get their component's smallest id, or null. Very long texts are read whole; an empty table gives an empty table.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "ngram_join")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    common, tokens = _survey(rows, width)
    buckets = max(8, int(spark.conf.get("spark.sql.shuffle.partitions")), tokens // BUCKET_TOKENS + 1)
    answered = "bucket int, doc_id long, text_key long, n long, common binary, keys binary, counts binary, tokens binary, levels binary"
    rows.mapInArrow(_requests(width, common, buckets), _ASK).groupBy("bucket").applyInArrow(
        _shared(buckets), answered
    ).write.parquet(f"{folder}/answers")
    answers = spark.read.parquet(f"{folder}/answers")
    members = answers.where("text_key is not null").select("doc_id", "text_key", "n", "common")
    texts = members.where("n > 0").select("text_key", "n", "common").distinct()
    texts = texts.withColumn("bucket", _bucket("text_key", buckets))
    blocks = answers.where("text_key is null").select("bucket", "keys", "counts", "tokens", "levels")
    blocks.groupBy("bucket").cogroup(texts.groupBy("bucket")).applyInArrow(
        _index(percent, frequent_level), "text_key long, n long, tokens binary, index array<long>"
    ).write.parquet(f"{folder}/index")
    indexed = spark.read.parquet(f"{folder}/index")

    # Every key's texts meet at the smallest of them.
    entries = indexed.select("text_key", "n", F.explode("index").alias("key"))
    places = entries.groupBy("key").agg(F.min("text_key").alias("place"), F.count(F.lit(1)).alias("texts")).where("texts > 1")
    meetings = entries.join(places, "key").select("place", "text_key", "n").distinct()
    blocks_of = meetings.groupBy("place").agg((F.floor(F.sum("n") / BLOCK_TOKENS) + 1).alias("parts"))
    own = F.pmod(F.xxhash64("text_key"), F.col("parts"))
    dealt = meetings.join(blocks_of, "place").select(
        "place", "text_key", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other")
    ).select("place", "text_key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    links = dealt.join(indexed.select("text_key", "n", "tokens"), "text_key").groupBy("place", "low", "high").applyInArrow(
        _verify(percent), "a long, b long"
    )
    components = connected_components(links).withColumnRenamed("node", "text_key")

    first = members.where("n > 0").groupBy("text_key").agg(F.min("doc_id").alias("first_id"))
    placed = first.join(components, "text_key", "left").withColumn("root", F.coalesce("root", "text_key"))
    least = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = placed.join(least, "root").select("text_key", "component_id")
    full = members.where("n > 0").join(named, "text_key").select("doc_id", "n", "component_id")
    return full.unionByName(members.where("n = 0").select("doc_id", "n", F.col("doc_id").alias("component_id"))).select(
        F.col("doc_id").alias(id_col), F.col("n").alias("n_shingles"), "component_id"
    )


def _bucket(column: str, buckets: int):
    """The unsigned remainder of a 64-bit key, as numpy takes it."""
    high, low = F.shiftrightunsigned(column, 32), F.col(column).bitwiseAND(F.lit(0xFFFFFFFF))
    return ((high % buckets * ((1 << 32) % buckets) + low) % buckets).cast("int")


def drop_near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", stored: bool = False
) -> DataFrame:
    """``docs`` with one row, that with the smallest id, for each component of :func:`ngram_join`; all columns stay.

    Rows are told apart whatever their ids: of a row that is there twice one stays, and a row without an id stays only
    where its whole component has none. Rows without words all stay, and an empty table gives an empty table. ``stored``
    says that ``docs`` are rows of files as they were written, which saves writing them once more.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "near_duplicates")
    row = free_name(docs, "_row")
    rows = numbered(docs, row, f"{folder}/rows", stored=stored)
    plain = rows.select(F.col(id_col).alias("id"), F.col(row).alias("row"), F.col(text_col).alias("text"))
    joined = ngram_join(plain, id_col="row", text_col="text").select("row", "component_id")
    joined.join(plain.select("id", "row"), "row").write.parquet(f"{folder}/components")
    members = spark.read.parquet(f"{folder}/components")
    least = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row"))
    kept = members.groupBy("component_id").agg(least["row"].alias("row"))
    dropped = members.join(kept, "row", "left_anti").select(F.col("row").alias(row))
    return rows.join(dropped, row, "left_anti").select(*docs.columns)

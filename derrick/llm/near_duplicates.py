"""Near-duplicate texts by Order MinHash and banded alignment.

A sketch of a text is made of a few shingles that come first in a random order
of all shingles, put back in the order of the text.  Texts that share one of
their sketches may be near duplicates.  Short texts have sketches of two shingles
that no pair of near duplicates can fail to share.  In large groups of copies not every pair is
compared: each member is aligned with the most central members of every bucket it
is in, and classes are the connected components of the links found.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from derrick.llm.common import add_columns, blocks, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Sketches of each text, and shingles in each.  Two texts of similarity s share a given
#: sketch with a chance of about s ** SKETCH_SHINGLES, so at 0.8 all are missed once in 200,000 pairs of long
#: texts, and once in 10,000 of texts with 20 shingles.
SKETCHES, SKETCH_SHINGLES = 40, 6
#: Texts of up to so many shingles get :func:`short_sketches` too, which miss no pair of such texts.
SHORT_SHINGLES = 25

#: Members of each bucket that all others in it are aligned with first; each later round takes GROWTH times as many.
LEADERS, GROWTH = 4, 8
#: Shingles that one task counts, about, when it finds out which ones occur in several texts.
COUNTED_SHINGLES = 1_000_000
#: 64-bit words of a text's marks (:func:`marks`).
MARK_WORDS = 32
#: Bitmaps of the filter for texts to align: 16 MB in all.
FILTER_BITMAPS = 4096

_U = np.uint64
_BASE, _GOLD = _U(0x9E3779B97F4A7C15), _U(0xD6E8FEB86659FD93)
_PARTING = np.frombuffer(bytes(not (chr(b).isalnum() or b > 127) for b in range(256)), bool)
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.uint64) + _U(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U(32))) * _GOLD
    x = (x ^ (x >> _U(29))) * _BASE
    return x ^ (x >> _U(32))


def labelled_shingles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles in text order, and where each text's begin (with the end).

    Words are as in :func:`derrick.llm.common.words`.  A text of fewer than five
    words, but not none, is one shingle.  A shingle that occurs again in a text gets another
    hash for each occurrence.
    """
    data = [(t or "").encode() for t in texts]
    raw = np.frombuffer(b" ".join(data) + b" ", np.uint8)
    parting = _PARTING[raw]
    edges = np.flatnonzero(np.diff(parting, prepend=True))
    first, past = edges[::2], edges[1::2]
    # Sums of byte * base ** place, taken back to place 0 by powers of the inverse, hash any stretch.
    powers = np.full(len(raw), _BASE, _U)
    powers[0] = 1
    sums = np.concatenate([[_U(0)], np.cumsum(_LOWER[raw] * np.multiply.accumulate(powers))])
    powers[1:] = _U(pow(int(_BASE), -1, 1 << 64))
    word = _mix((sums[past] - sums[first]) * np.multiply.accumulate(powers)[first])
    text_ends = np.cumsum([len(d) + 1 for d in data])
    doc = np.searchsorted(text_ends, first, side="right")
    n_words = np.bincount(doc, minlength=len(texts))
    padded, padded_doc = np.concatenate([word, np.zeros(SHINGLE_WORDS, _U)]), np.concatenate([doc, np.full(SHINGLE_WORDS, -1)])
    shingle = np.zeros(len(word), _U)
    for k, factor in enumerate(_mix(np.arange(1, SHINGLE_WORDS + 1, dtype=_U))):
        shingle += np.where(padded_doc[k:k + len(word)] == doc, padded[k:k + len(word)], _U(0)) * factor
    whole = padded_doc[SHINGLE_WORDS - 1:SHINGLE_WORDS - 1 + len(word)] == doc
    starts = np.cumsum(n_words) - n_words
    short = (n_words > 0) & (n_words < SHINGLE_WORDS)
    whole[starts[short]] = True
    shingle, doc = shingle[whole], doc[whole]
    key = _mix(shingle + doc.astype(_U) * _BASE)
    order = np.argsort(key, kind="stable")
    new = np.diff(key[order], prepend=key[order[:1]] + _U(1)) != 0
    at = np.arange(len(key))
    occurrence = np.zeros(len(key), _U)
    occurrence[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return _mix(shingle + occurrence * _GOLD), np.concatenate([[0], np.cumsum(np.bincount(doc, minlength=len(texts)))])


def sketches(labels: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """A row of SKETCHES hashes for each text; all zero for texts without words.

    Each is made of the SKETCH_SHINGLES labelled shingles that come first in a random
    order, put back in the order of the text.
    """
    n = np.diff(cuts)
    out = np.zeros((len(n), SKETCHES), _U)
    doc = np.repeat(np.arange(len(n)), n)
    # Only hashes under a bound, met by about 15 shingles of a text, are sorted.
    bound = np.where(n > 24, (1 << 32) * 2.5 * SKETCH_SHINGLES / np.maximum(n, 1), 1 << 32).astype(_U)
    bounds, wanted = bound[doc], np.minimum(n, SKETCH_SHINGLES)
    for j in range(SKETCHES):
        seed = _mix(np.array([2 * j + 1], _U))[0] | _U(1)
        hashes = (labels * seed) >> _U(32)
        low = np.flatnonzero(hashes < bounds)
        few = np.bincount(doc[low], minlength=len(n)) < wanted
        if few.any():
            low = np.flatnonzero((hashes < bounds) | few[doc])
        low = low[np.argsort((doc[low].astype(_U) << _U(32)) | hashes[low], kind="stable")]
        counts = np.bincount(doc[low], minlength=len(n))
        place = np.arange(len(low)) - np.repeat(np.cumsum(counts) - counts, counts)
        chosen = np.sort(low[place < SKETCH_SHINGLES])
        counts = np.bincount(doc[chosen], minlength=len(n))
        place = np.arange(len(chosen)) - np.repeat(np.cumsum(counts) - counts, counts)
        factors = _mix(np.arange(1, SKETCH_SHINGLES + 1, dtype=_U) + _U(1000 * j))
        starts = (np.cumsum(counts) - counts)[n > 0]
        if len(starts):
            out[n > 0, j] = _mix(np.add.reduceat(_mix(labels[chosen]) * factors[place], starts))
    return out


def short_sketches(labels: np.ndarray) -> np.ndarray:
    """Sketches of two shingles each, one of which every two texts of similarity SIMILARITY or more share.

    At least that share of either text's shingles is in their alignment.  So the two aligned shingles with
    the smallest hashes are, in both texts, among the smallest: at most all those left out come before them.
    """
    few = len(labels) - int(np.ceil(SIMILARITY * len(labels) - 1e-6)) + 2
    low = np.sort(np.argsort(labels)[:few])
    one, other = np.triu_indices(len(low), 1)
    return _mix(_mix(labels[low[one]]) * _GOLD + labels[low[other]])


def marks(labels: np.ndarray) -> np.ndarray:
    """A bit for every shingle, at a place that its hash decides; several shingles may share one.

    A bit that only one of two texts has stands for a shingle at least that the other lacks.  So the marks
    bound from above how many shingles two texts have in common, the more closely the shorter they are.
    """
    bits = np.zeros(64 * MARK_WORDS, np.uint8)
    bits[(labels >> _U(20)) % _U(len(bits))] = 1
    return np.packbits(bits).view(np.int64)


def aligned_similarity(one: np.ndarray, other: np.ndarray, least: float = SIMILARITY) -> float:
    """Shingles that an alignment matches in order, as a share of all shingles of the two texts; 0 if under ``least``.

    Labelled shingles occur once in a text, so the best alignment is the longest
    increasing run of their places.  More than ``band`` places apart, two shingles can't both be
    in an alignment that reaches ``least``.
    """
    both = len(one) + len(other)
    needed = least / (1 + least) * both - 1e-9
    _, here, there = np.intersect1d(one, other, assume_unique=True, return_indices=True)
    if not len(here) or len(here) < needed:
        return 0.0
    band = both - 2 * needed
    near = np.abs(here - there) <= band
    places = there[near][np.argsort(here[near])]
    if len(places) and (np.diff(places) <= 0).any():
        ends: list[int] = []
        for place in places.tolist():
            at = bisect_left(ends, place)
            ends[at:at + 1] = [place]
        places = ends
    return len(places) / (both - len(places)) if len(places) >= needed else 0.0


def row_key(text_col: str = "text", id_col: str = "doc_id") -> Column:
    """An identity of a row by its id and text; repeated rows share it."""
    return F.unhex(F.md5(F.concat(F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.lit(":"), F.coalesce(F.col(text_col), F.lit("")))))


def _signatures(batch: pa.RecordBatch) -> list:
    """The digest of each text's words, the number of its shingles, its sketches and its marks."""
    texts, digests, sizes, rows, marked = batch.column("text").to_pylist(), [], [], [], []
    for a, b in blocks(texts):
        labels, cuts = labelled_shingles(texts[a:b])
        for text, first, past in zip(texts[a:b], cuts, cuts[1:]):
            content = labels[first:past].tobytes() if past > first else (text or "").encode()
            digests.append(hashlib.blake2b(content, digest_size=16).digest())
            marked.append(marks(labels[first:past]))
        sizes += np.diff(cuts).tolist()
        found = sketches(labels, cuts)
        for r, first, past in zip(found, cuts, cuts[1:]):
            short = short_sketches(labels[first:past]) if past - first <= SHORT_SHINGLES else r[:0]
            rows.append(np.concatenate([r, short]) if past > first else r[:0])
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
    values = np.concatenate([*rows, np.zeros(0, _U)]).view(np.int64)
    bits = pa.ListArray.from_arrays(pa.array(np.arange(len(marked) + 1, dtype=np.int32) * MARK_WORDS), pa.array(np.concatenate([*marked, np.zeros(0, np.int64)])))
    return [pa.array(digests, pa.binary()), pa.array(sizes, pa.int32()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(values)), bits]


def bucket_members(texts: DataFrame) -> DataFrame:
    """A row for each sketch that a text shares with others: sketch, key, shingles, size (of the bucket), root, common and weight.

    ``root`` names the class of the text, at first the text itself; ``common`` is how many
    of its shingles can be in another text, at first all.  The texts with most
    ``weight`` share most sketches with others.
    """
    members = texts.select("key", "shingles", F.explode("sketches").alias("sketch"))
    sizes = members.groupBy("sketch").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(members.join(sizes, "sketch"), "buckets")
    central = members.groupBy("key").agg(F.sum("size").alias("weight"))
    return members.join(central, "key").withColumns({"root": F.col("key"), "common": F.col("shingles")})


def leaders_of(members: DataFrame, n: int) -> DataFrame:
    """The ``n`` members of each bucket with most weight."""
    order = Window.partitionBy("sketch").orderBy(F.desc("weight"), "key")
    return members.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).drop("rank")


def pairs_with(leaders: DataFrame, members: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) of a leader and a member of its bucket, of different classes and with enough in common to be similar.

    Where both sides have ``marks``, pairs that these show to be too different are left out as well.
    """
    marked = ["marks"] if "marks" in members.columns else []
    ahead = leaders.select("sketch", F.col("key").alias("leader"), F.col("root").alias("its_root"), F.col("shingles").alias("n"), F.col("common").alias("c"),
                           *[F.col(m).alias("its_marks") for m in marked])
    needed = (F.col("shingles") + F.col("n")) * (SIMILARITY / (1 + SIMILARITY)) - 1e-6
    enough = F.least("common", "c") >= needed
    if marked:
        lacking = lambda one, other: sum((F.bit_count(F.col(one)[i].bitwiseAND(F.bitwise_not(F.col(other)[i]))) for i in range(MARK_WORDS)), F.lit(0))
        enough &= (F.col("shingles") - lacking("marks", "its_marks") >= needed) & (F.col("n") - lacking("its_marks", "marks") >= needed)
    return (members.join(ahead, "sketch").where((F.col("root") != F.col("its_root")) & enough)
            .select(F.least("key", "leader").alias("a"), F.greatest("key", "leader").alias("b")).distinct())


def of_several_classes(members: DataFrame) -> DataFrame:
    """Members of buckets with more than one root; those of the smallest classes weigh most."""
    classes = members.groupBy("sketch", "root").agg((-F.count("*")).alias("weight"))
    several = classes.groupBy("sketch").agg(F.count("*").alias("classes")).where("classes > 1").drop("classes")
    return members.drop("weight").join(classes.join(several, "sketch"), ["sketch", "root"])


def unsettled(members: DataFrame, leaders: DataFrame, roots: DataFrame) -> DataFrame:
    """Members that haven't led their bucket, of buckets where these are of several classes."""
    rest = members.join(leaders.select("sketch", "key"), ["sketch", "key"], "left_anti").drop("root")
    rest = rest.join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
    return of_several_classes(stored(rest, "rest"))  # which goes through them twice


def with_common(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Counts for each member how many of its shingles another member has too, and drops those that have too few for any link.

    Edits of a text's own make shingles that no other has, so this settles most
    texts at the rim of a large group without an alignment.
    """
    keys = stored(members.select("key", "shingles").distinct(), "rim")
    ranges = 16 + (keys.agg(F.sum("shingles")).first()[0] or 0) // COUNTED_SHINGLES

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for a, b in blocks(frame["text"].tolist()):
                labels, cuts = labelled_shingles(frame["text"].tolist()[a:b])
                for key, first, past in zip(frame["key"][a:b], cuts, cuts[1:]):
                    own = labels[first:past]
                    part = (own >> _U(20)) % _U(ranges)
                    found = np.unique(part)
                    yield pd.DataFrame({"key": [key] * len(found), "part": found.astype(np.int64), "labels": [own[part == p].view(np.int64) for p in found]})

    def count(frame: pd.DataFrame) -> pd.DataFrame:
        sizes = frame["labels"].map(len).to_numpy()
        _, which, times = np.unique(np.concatenate(frame["labels"].to_numpy()), return_inverse=True, return_counts=True)
        shared = np.add.reduceat((times[which] > 1).astype(np.int64), np.cumsum(sizes) - sizes)
        return pd.DataFrame({"key": frame["key"], "common": shared})

    dealt = texts.join(keys.select("key"), "key").select("key", "text").mapInPandas(deal, "key binary, part long, labels array<long>")
    common = dealt.groupBy("part").applyInPandas(count, "key binary, common long").groupBy("key").agg(F.sum("common").alias("common"))
    return of_several_classes(members.drop("common").join(common, "key").where(F.col("common") >= F.col("shingles") * SIMILARITY - 1e-6))


def likely_in(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows whose ``key`` is in ``keys``, and a few others: spares a join the shuffle of most other rows.

    The keys' hashes are bits of FILTER_BITMAPS bitmaps of 4 KB, so what is broadcast has a fixed size.
    """
    bit = F.pmod(F.xxhash64("key"), F.lit(FILTER_BITMAPS * 32768)) + 1
    bitmaps = keys.groupBy(F.bitmap_bucket_number(bit).alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("_bits"))
    place = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("_bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = rows.withColumn("_bucket", F.bitmap_bucket_number(bit)).join(F.broadcast(bitmaps), "_bucket")
    return marked.where(F.getbit(byte, (place % 8).cast("int")) == 1).drop("_bucket", "_bits")


def _align(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        one, other, linked = frame["text_a"].tolist(), frame["text_b"].tolist(), []
        for a, b in blocks([x + y for x, y in zip(one, other)]):
            distinct = list(dict.fromkeys(one[a:b] + other[a:b]))
            labels, cuts = labelled_shingles(distinct)
            of = {t: labels[first:past] for t, first, past in zip(distinct, cuts, cuts[1:])}
            linked += [aligned_similarity(of[x], of[y]) > 0 for x, y in zip(one[a:b], other[a:b])]
        yield frame.loc[linked, ["a", "b"]]


def texts_of(keys: DataFrame, docs: DataFrame) -> DataFrame:
    """The text of each of the distinct keys."""
    found = likely_in(docs.select(row_key().alias("key"), F.coalesce("text", F.lit("")).alias("text")), keys)
    return found.join(keys, "key").dropDuplicates(["key"])  # Spark would move a semi join ahead of the filter


def aligned(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) of keys whose texts are near duplicates."""
    with_texts = (pairs.join(texts.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b")
                  .join(texts.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a"))
    return with_texts.mapInPandas(_align, "a binary, b binary")


def connected_components(edges: DataFrame) -> DataFrame:
    """For each end of an edge (a, b), the smallest end in its component: rows (key, root), without key = root.

    Alternates two steps that link all neighbours of a node to the smallest one,
    first the larger neighbours, then the others.
    """
    edges, before = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges"), None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = stored(edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").union(least).distinct(), "edges")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.select(F.col("a").alias("key"), F.col("b").alias("root"))
        before = now


def merged_roots(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots`` after further links (a, b): only the classes that these join are gone through again."""
    for end in ("a", "b"):
        links = links.join(roots.select(F.col("key").alias(end), F.col("root").alias("_root")), end, "left").withColumn(end, F.coalesce("_root", end)).drop("_root")
    merged = connected_components(links.select("a", "b").where("a <> b"))
    moved = roots.join(merged.select(F.col("key").alias("root"), F.col("root").alias("_root")), "root", "left")
    return stored(moved.select("key", F.coalesce("_root", "root").alias("root")).union(merged), "roots")


def linked_roots(signed: DataFrame, docs: DataFrame) -> DataFrame:
    """The class (key, root) of every text that is linked to one with a smaller key, from rows of key, shingles, sketches and marks."""
    members, n = bucket_members(signed), LEADERS
    leaders = stored(leaders_of(members, n), "leaders")
    done = stored(pairs_with(leaders, members), "pairs")
    texts = stored(texts_of(stored(members.select("key").distinct(), "wanted"), docs), "candidates")
    roots = connected_components(aligned(done, texts))
    members = stored(unsettled(members.where(F.col("size") > n + 1), leaders, roots), "unsettled")  # in smaller buckets all pairs are done
    if not members.isEmpty():
        members = stored(with_common(members, texts).join(signed.select("key", "marks"), "key"), "unsettled")
    while not members.isEmpty():
        n *= GROWTH
        leaders = stored(leaders_of(members, n), "leaders")
        pairs = stored(pairs_with(leaders, members).join(done, ["a", "b"], "left_anti"), "pairs")
        links = stored(aligned(pairs, texts), "links")
        if not links.isEmpty():
            roots = merged_roots(roots, links)
        done = done.union(pairs)
        members = stored(unsettled(members, leaders, roots), "unsettled")
    return roots


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """The class of near duplicates of every row of ``docs`` (doc_id, text).

    Returns doc_id, class_id (the smallest doc_id in the class), key (:func:`row_key`) and class_key
    (the key of the row that stands for the class, one with that doc_id).  Texts
    are linked when an alignment of their five-word shingles matches at least
    0.8 of them.  A null text counts as empty; texts without words are linked
    if they are equal.  Rows with a null id have a class like any others.
    """
    rows = stored(add_columns(docs.select("doc_id", "text", row_key().alias("key")), "digest binary, shingles int, sketches array<long>, marks array<long>", _signatures, drop=("text",)), "signatures")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key"))
    texts = stored(rows.groupBy("digest").agg(first.alias("first"), F.any_value("shingles").alias("shingles"), F.any_value("sketches").alias("sketches"), F.any_value("marks").alias("marks"))
                   .select("digest", "first", F.col("first.key").alias("key"), "shingles", "sketches", "marks"), "texts")
    roots = linked_roots(texts, docs)
    texts = texts.drop("shingles", "sketches", "marks").join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
    classes = texts.groupBy("root").agg(F.min("first").alias("of"))
    named = texts.join(classes, "root").select("digest", F.col("of.doc_id").alias("class_id"), F.col("of.key").alias("class_key"))
    return rows.select("doc_id", "key", "digest").join(named, "digest").drop("digest")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each class of near duplicates, that with the smallest doc_id, with all its columns."""
    kept = duplicate_classes(docs).select(F.col("class_key").alias("_key")).distinct()
    return docs.withColumn("_key", row_key()).join(kept, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")

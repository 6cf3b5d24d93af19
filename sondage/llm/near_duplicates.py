"""Near-duplicate documents, found by posting them under the coordinates of their MinHash signature.

1. Documents with the same set of word shingles form a class; one of each class goes on.
2. Every class gets a signature: for each of ``coordinates`` hash functions the smallest hash of its set.
   Two sets with similarity s agree in about ``s * coordinates`` coordinates.
3. A class is posted under (coordinate, value) pairs. Pairs of classes that agree in at least
   ``matches`` coordinates share one of their ``coordinates - matches + 1`` rarest pairs, whatever the
   order of rarity is, so only this prefix is posted and the long lists of common pairs are skipped.
4. Lists give candidates. Pairs are first counted coordinate by coordinate, on one byte of each. Only the
   documents that agree with another one go on, and are compared on their full sets.

A list of many copies is not expanded into all pairs. Its members are first compared with one
central member, then with a random one of the list's largest component. Only members that are still
apart from that component are compared with the whole list, block by block and on sketches that
rule out no link, so that just the likely pairs leave a block. Components come out as if all pairs
had been compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sondage.llm.components import components
from sondage.llm.word_hashes import mix, shingle_sets, slices
from sondage.llm.working_tables import keep

LIST_SLOTS = 1 << 18
FEW_COORDINATES = 8  # similar sets differ in all of them with a chance of 0.2 ** 8
ID_BITMAPS = 128
BLOCK = 1024
PAIRS = 1 << 18
MATRIX_BYTES = 16 << 20


def _multipliers(coordinates: int) -> np.ndarray:
    return np.random.default_rng(7).integers(1, 2**63, coordinates, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _signatures(sets: list[np.ndarray], coordinates: int) -> np.ndarray:
    """One row of 32-bit minimums for each set; no set may be empty."""
    begin = np.concatenate(([0], np.cumsum([len(s) for s in sets])))[:-1]
    values = np.concatenate(sets)
    out = np.empty((len(sets), coordinates), dtype=np.uint32)
    for k, m in enumerate(_multipliers(coordinates)):
        out[:, k] = np.minimum.reduceat(values * m, begin) >> np.uint64(32)
    return out


def _tokens(signatures: list[bytes], coordinates: int) -> np.ndarray:
    """A 64-bit hash of each (coordinate, value) pair."""
    table = np.frombuffer(b"".join(signatures), np.uint32).reshape(-1, coordinates).astype(np.uint64)
    return mix(table | (np.arange(coordinates, dtype=np.uint64) << np.uint64(32)))


def _signer(words: int, coordinates: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part.column("text"), words)
                digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
                full = [k for k, s in enumerate(sets) if len(s)]
                signed: list[bytes | None] = [None] * len(sets)
                brief: list[bytes | None] = [None] * len(sets)
                if full:
                    for k, row in zip(full, _signatures([sets[k] for k in full], coordinates)):
                        signed[k], brief[k] = row.tobytes(), row.astype(np.uint8).tobytes()
                yield pa.record_batch(
                    [part.column("id"), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(digests, pa.binary()), pa.array(signed, pa.binary()), pa.array(brief, pa.binary())],
                    names=["id", "n_shingles", "digest", "signature", "brief"],
                )

    return sign


def _list_lengths(classes: DataFrame, coordinates: int) -> np.ndarray:
    """About how many classes share each (coordinate, value) pair, by a fixed number of slots."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LIST_SLOTS, np.int64)
        for batch in batches:
            if batch.num_rows:
                tokens = _tokens(batch.column("signature").to_pylist(), coordinates)
                total += np.bincount((tokens % np.uint64(LIST_SLOTS)).ravel().astype(np.int64), minlength=LIST_SLOTS)
        slots = np.flatnonzero(total)
        yield pa.record_batch([pa.array(slots), pa.array(total[slots])], names=["slot", "n"])

    out = np.zeros(LIST_SLOTS, np.int64)
    found = classes.select("signature").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    out[found.column("slot").to_numpy()] = found.column("n").to_numpy()
    return out


def _poster(lengths, coordinates: int, prefix: int, rarest: bool = True):
    """Rows under ``prefix`` pairs of each class: its rarest ones, or those of the first coordinates.

    ``common`` is large for central members.
    """

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            tokens = _tokens(batch.column("signature").to_pylist(), coordinates)
            length = lengths.value[(tokens % np.uint64(LIST_SLOTS)).astype(np.int64)]
            order = np.lexsort((tokens, length), axis=1) if rarest else np.tile(np.arange(coordinates), (len(tokens), 1))
            order = order[:, :prefix]
            common = np.repeat(length.sum(axis=1), prefix)
            chosen = np.take_along_axis(tokens, order, axis=1).ravel().view(np.int64)
            where = pa.array(np.repeat(np.arange(batch.num_rows), prefix))
            yield pa.record_batch(
                [pa.array(chosen), batch.column("id").take(where), batch.column("n_shingles").take(where), pa.array(common)],
                names=["token", "id", "n", "common"],
            )

    return post


def _agreeing(matches: int):
    """Keep pairs whose signatures agree in enough coordinates."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                low, high = (
                    np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(batch.num_rows, -1)
                    for c in ("low_detail", "high_detail")
                )
                yield batch.select(["low", "high"]).filter(pa.array((low == high).sum(axis=1) >= matches))

    return compare


def _overlapping(words: int, percent: int):
    """Keep pairs whose full sets share ``percent`` per cent of their union."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "high_detail"):
                sets = []
                for side in ("low", "high"):
                    _, first, place = np.unique(part.column(side).to_numpy(), return_index=True, return_inverse=True)
                    own = shingle_sets(part.column(f"{side}_detail").take(pa.array(first)), words)
                    sets.append([own[k] for k in place])
                linked = []
                for a, b in zip(*sets):
                    shared = len(np.intersect1d(a, b, assume_unique=True))
                    linked.append(100 * shared >= percent * (len(a) + len(b) - shared))
                yield part.select(["low", "high"]).filter(pa.array(linked, pa.bool_()))

    return compare


def _sketcher(words: int):
    """Sketches of sets: a bit for each slot, telling whether an odd number of shingles fell into it.

    Two sketches differ in at most as many bits as their sets differ in shingles. There are four to
    eight slots a shingle; a sketch folded in half by XOR is the sketch of half the width.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "detail"):
                out = []
                for s in shingle_sets(part.column("detail"), words):
                    width = max(64, 1 << (4 * len(s) - 1).bit_length())
                    odd = np.bincount((mix(s) % np.uint64(width)).astype(np.int64), minlength=width) & 1
                    out.append(np.packbits(odd.astype(np.uint8)).tobytes())
                yield pa.record_batch([part.column("id"), pa.array(out, pa.binary())], names=["id", "detail"])

    return sketch


def _close_sketches(percent: int):
    """Which pairs of sketches leave room for ``percent`` per cent of the union being shared."""

    def close(a: np.ndarray, b: np.ndarray, both: np.ndarray) -> np.ndarray:
        differ = np.bitwise_count(a.view(np.uint64) ^ b.view(np.uint64)).sum(axis=1, dtype=np.int64)
        return (100 + percent) * differ <= (100 - percent) * both

    return close


def _close_signatures(matches: int):
    """Which pairs of signatures agree in enough coordinates."""
    return lambda a, b, both: np.bitwise_count(np.packbits(a == b, axis=1)).sum(axis=1, dtype=np.int64) >= matches


def _folded(details: np.ndarray, width: int) -> np.ndarray:
    return np.bitwise_xor.reduce(details.reshape(len(details), -1, width), axis=1)


def _met(group: np.ndarray, searching: np.ndarray, searched: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of each searching row with those of all searched rows of its group, about ``PAIRS`` at a time."""
    left, right = np.flatnonzero(searching), np.flatnonzero(searched)
    begin = np.searchsorted(group[right], group[left])
    count = np.searchsorted(group[right], group[left], side="right") - begin
    ends = np.cumsum(count)
    at = 0
    while at < len(left):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + PAIRS, side="right")))
        own = count[at:to]
        first = np.repeat(begin[at:to] - (ends[at:to] - own - done), own)
        yield np.repeat(left[at:to], own), right[first + np.arange(len(first))]
        at = to


def _close_pairs(close, percent: int):
    """Pairs of a searching and a searched row of the same group, from different components, that are close.

    Rows come sorted by group. A group that goes on in the next batch waits for it.
    """

    def compare(rows: pa.Table, group: np.ndarray) -> Iterator[pa.RecordBatch]:
        ids, component, n = (rows.column(c).to_numpy() for c in ("id", "component", "n"))
        details = rows.column("detail").to_pylist()
        widths = np.array([len(d) for d in details], dtype=np.int64)
        place, tables = np.zeros(len(details), np.int64), {}
        for w in np.unique(widths):
            own = np.flatnonzero(widths == w)
            place[own] = np.arange(len(own))
            tables[int(w)] = np.frombuffer(b"".join(details[k] for k in own), np.uint8).reshape(len(own), -1)
        for a, b in _met(group, *(rows.column(c).to_numpy() for c in ("searching", "searched"))):
            near = component[a] != component[b]
            near &= 100 * np.minimum(n[a], n[b]) >= percent * np.maximum(n[a], n[b])
            a, b = a[near], b[near]
            kinds = widths[a] << 32 | widths[b]
            for kind in np.unique(kinds):
                x, y = a[kinds == kind], b[kinds == kind]
                wide, other = int(kind >> 32), int(kind & 0xFFFFFFFF)
                step = max(1, MATRIX_BYTES // max(wide, other))
                for k in range(0, len(x), step):
                    i, j = x[k : k + step], y[k : k + step]
                    width = min(wide, other)
                    found = close(_folded(tables[wide][place[i]], width), _folded(tables[other][place[j]], width), n[i] + n[j])
                    i, j = ids[i[found]], ids[j[found]]
                    yield pa.record_batch([pa.array(np.minimum(i, j)), pa.array(np.maximum(i, j))], names=["low", "high"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([rest, rows]) if rest else rows
            keys = np.stack([rows.column(c).to_numpy() for c in ("token", "r", "c")])
            group = np.concatenate(([0], np.cumsum((keys[:, 1:] != keys[:, :-1]).any(axis=0))))
            last = int(np.searchsorted(group, group[-1]))
            yield from compare(rows.slice(0, last), group[:last])
            rest = rows.slice(last)
        if rest:
            yield from compare(rest, np.zeros(rest.num_rows, np.int64))

    return search


def _pairs(a: str, b: str) -> list:
    """Two ids as the columns ``low`` and ``high``."""
    return [F.least(a, b).alias("low"), F.greatest(a, b).alias("high")]


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = 5,
    percent: int = 80,
    coordinates: int = 64,
    matches: int = 36,
) -> DataFrame:
    """``(<id_column>, n_shingles, component_id, kept)`` for every row of ``docs``.

    Two documents are linked when their sets of ``words``-word shingles share at least ``percent``
    per cent of their union. ``component_id`` is the smallest id that links lead to; ``kept`` marks
    the document with that id. Links of exactly ``percent`` are missed with a chance of about one in
    100,000 at the default ``coordinates`` and ``matches``, closer ones far more rarely.

    A text with fewer than ``words`` words has one shingle, all of it. Null, empty and blank texts
    have none and are linked with nothing. Rows with a null id are kept, alone, with a null
    ``component_id``. Rows that repeat an id are judged row by row. Other columns are not read.
    """
    signed = keep(
        docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
        .mapInArrow(_signer(words, coordinates), "id long, n_shingles long, digest binary, signature binary, brief binary"),
        "signatures",
    )
    classes = keep(
        signed.where("id is not null and n_shingles > 0")
        .groupBy("digest").agg(F.min(F.struct("id", "n_shingles", "signature", "brief")).alias("first"))
        .select("digest", "first.*"),
        "classes",
    )
    linked = _linked_classes(docs, classes, id_column, text_column, words, percent, coordinates, matches)
    whole = classes.select("digest", "id").join(linked, "id", "left").select(
        "digest", F.coalesce("component", "id").alias("component")
    )
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return signed.select("id", "n_shingles", "digest").join(whole, "digest", "left").select(
        F.col("id").alias(id_column),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def _linked_classes(docs, classes, id_column, text_column, words, percent, coordinates, matches) -> DataFrame:
    """``(id, component)`` of the classes that are linked with others."""
    spark = docs.sparkSession
    lengths = spark.sparkContext.broadcast(_list_lengths(classes, coordinates))
    posted = keep(
        classes.select("id", "n_shingles", "signature").mapInArrow(
            _poster(lengths, coordinates, coordinates - matches + 1), "token long, id long, n long, common long"
        ),
        "postings",
    )
    briefs = classes.select("id", F.col("brief").alias("detail"))
    alike = _groups(posted, briefs, _agreeing(matches), briefs, _close_signatures(matches), percent)
    texts = keep(
        docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("detail"))
        .transform(_marked, alike).join(alike.select("id"), "id"),
        "candidate-texts",
    )
    sketches = keep(texts.mapInArrow(_sketcher(words), "id long, detail binary"), "sketches")
    post = _poster(lengths, coordinates, min(coordinates, FEW_COORDINATES), rarest=False)
    within = (
        classes.join(alike.select("id"), "id").select("id", "n_shingles", "signature")
        .mapInArrow(post, "token long, id long, n long, common long")
        .join(alike, "id").withColumn("token", F.xxhash64("token", "component")).drop("component")
    )
    return _groups(within, texts, _overlapping(words, percent), sketches, _close_sketches(percent), percent)


def _marked(rows: DataFrame, some: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``id`` is not in ``some``, so that a join need not move their texts.

    Ids are marked in a bitmap of fixed size, at most ``ID_BITMAPS`` rows of 4 KB, which every executor gets.
    """
    place = {"bitmap": f"pmod(xxhash64(id), {ID_BITMAPS})", "bit": f"pmod(xxhash64(id) div {ID_BITMAPS}, 32768)"}
    marks = some.selectExpr(*[f"{v} as {k}" for k, v in place.items()]).groupBy("bitmap").agg(
        F.bitmap_construct_agg("bit").alias("marks")
    )
    byte = f"cast(conv(hex(substring(marks, int({place['bit']} div 8) + 1, 1)), 16, 10) as int)"
    return (
        rows.join(F.broadcast(marks), F.expr(place["bitmap"]) == marks["bitmap"])
        .where(f"getbit({byte}, int({place['bit']} % 8)) = 1").select(rows.columns)
    )


def _groups(posted: DataFrame, details: DataFrame, compare, sketches: DataFrame, close, percent: int) -> DataFrame:
    """``(id, component)`` under the links that ``compare`` confirms among members of the same list.

    ``details`` has what it compares: a ``detail`` for each ``id``. ``sketches`` has what ``close``
    compares to find the pairs that may be links.
    """
    shared = posted.groupBy("token").agg(F.count("*").alias("members"), F.max(F.struct("common", "id", "n")).alias("hub"))
    posted = keep(posted.join(shared.where("members > 1"), "token"), "shared-postings")

    def confirmed(pairs: DataFrame) -> DataFrame:
        side = {s: details.select(F.col("id").alias(s), F.col("detail").alias(f"{s}_detail")) for s in ("low", "high")}
        both = pairs.distinct().join(side["high"], "high").join(side["low"], "low")
        return keep(
            both.select("low", "high", "low_detail", "high_detail").mapInArrow(compare, "low long, high long"), "links"
        )

    hubs = posted.where("id != hub.id").where(_near_in_size("n", "hub.n", percent))
    links = confirmed(hubs.select(*_pairs("id", "hub.id")))
    found = components(links)
    for everyone in (False, True):
        # short lists are compared whole at once
        lists = posted if everyone else posted.where(F.col("members") > BLOCK)
        placed = lists.select("token", "id", "n").join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
        draw = F.struct(F.xxhash64("id", F.expr("token % 4")).alias("draw"), "id", "n")
        # very long documents count as several
        sizes = placed.groupBy("token", "component").agg(F.sum(F.expr("1 + n div 4096")).alias("size"), F.max(draw).alias("drawn"))
        main = sizes.groupBy("token").agg(
            F.count("*").alias("parts"), F.sum("size").alias("total"), F.max(F.struct("size", "component", "drawn")).alias("main")
        )
        apart = keep(placed.join(main.where("parts > 1"), "token"), "lists-apart")
        if apart.isEmpty():
            continue
        if everyone:
            pairs = _likely_pairs(apart, sketches, close, percent)
        else:  # a random member of the list's main component
            pairs = apart.where("component != main.component").where(_near_in_size("n", "main.drawn.n", percent))
            pairs = pairs.select(*_pairs("id", "main.drawn.id"))
        new = confirmed(pairs)
        if not new.isEmpty():
            links = links.unionByName(new)
            found = components(links)
    return found


def _near_in_size(a: str, b: str, percent: int):
    return F.expr(f"100 * least({a}, {b}) >= {int(percent)} * greatest({a}, {b})")


def _likely_pairs(apart: DataFrame, sketches: DataFrame, close, percent: int) -> DataFrame:
    """Members outside their list's main component, each with members of other components that it may be linked with.

    The outside members of a list, and all its members, are dealt into blocks of about ``BLOCK``; each block
    of the first meets each block of the second in a group of its own. Most lists are a single group.
    """
    placed = apart.selectExpr(
        "token", "id", "n", "component", "component != main.component as outside",
        f"int(ceil((total - main.size) / {BLOCK})) as rows", f"int(ceil(total / {BLOCK})) as columns",
    ).selectExpr("*", "int(pmod(xxhash64(id), rows)) as own_row", "int(pmod(xxhash64(id, 1), columns)) as own_column")
    met = F.expr(
        "explode(concat(transform(sequence(0, rows - 1), r -> struct(r as r, own_column as c, outside and r = own_row as searching, true as searched)),"
        " if(outside, transform(filter(sequence(0, columns - 1), c -> c != own_column), c -> struct(own_row as r, c as c, true as searching, false as searched)),"
        " array())))"
    )
    dealt = placed.select("token", "id", "n", "component", met.alias("met")).select("token", "met.*", "id", "n", "component")
    return (
        dealt.join(sketches, "id").repartition("token", "r", "c").sortWithinPartitions("token", "r", "c")
        .mapInArrow(_close_pairs(close, percent), "low long, high long")
    )

"""Cut out every passage that also stands elsewhere in the corpus, by sorted and induced suffixes.

A string of ``LENGTH`` bytes is judged by its place in the order of all
suffixes: it repeats if a neighbour shares a prefix that long.  Sorting every
suffix of a corpus would move hundreds of bytes for each byte of text, so the
order is built as in induced sorting:

1. Sample: each window of ``WINDOW`` bytes has one anchor, the place where a
   hash of eight bytes is smallest.  Equal strings have equal anchors.  Starts
   with one anchor form a run, with the core that all its strings share and
   the hull that holds them all.
2. Name: cores and hulls are counted by name.  A core seen once ends the matter,
   and so does a hull seen twice.  That leaves the edges of repeated passages.
3. Sort and induce: for those, the suffixes at the anchors are sorted outside
   memory, with the length of the prefix that neighbours share.  The suffixes
   before an anchor follow from it, one byte to the left at a time.
4. Recurse: a core with too many suffixes for one task is split in two, each
   half with a longer core, until every group fits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk.llm.text import SubstringHasher, mix, packed, runs, unpack, words
from roadrisk.session import checkpoint

LENGTH = 400
#: Bytes of a window for strings of ``LENGTH``; other lengths have windows in proportion.
WINDOW = 288
#: Bytes that stand for a word where passages are measured in words.
WORD_BYTES = 4
#: A longer stretch without white space is no word but writing without spaces, and stands for itself.
LONGEST_WORD = 24
#: Suffixes at anchors that one task sorts and induces at once, at most.
GROUP_ROWS = 20_000

_RUNS = "core long, hull long, id long, first int, back short, starts short"
_SPANS = "array<struct<start: int, end: int>>"
_SPANS_ARROW = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_EDGES = "core long, low short, high short, id long, first int, back short, many boolean, left binary, right binary"


def _anchor_runs(data: np.ndarray, offsets: np.ndarray, length: int, window: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts with one anchor: row, first and last start, and anchor, as places in ``data``."""
    rows = np.flatnonzero(np.diff(offsets) >= length)
    if not len(rows):
        return (rows,) * 4
    eight = np.lib.stride_tricks.sliding_window_view(data, 8)
    hashed = np.ascontiguousarray(eight).view("<u8").ravel() * np.uint64(0x9E3779B97F4A7C15)
    hashed ^= hashed >> np.uint64(29)
    hashed *= np.uint64(0xBF58476D1CE4E5B9)
    least = (hashed & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashed), dtype=np.uint64)
    span = 1
    while span * 2 <= window:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:len(least) - (window - span)], least[window - span:])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    change = np.ones(len(data) + 1, bool)
    change[1:len(anchor)] = anchor[1:] != anchor[:-1]
    inside = np.zeros(len(data) + 1, np.int8)
    np.add.at(inside, offsets[rows], 1)
    np.add.at(inside, offsets[rows + 1] - length + 1, -1)
    inside = np.cumsum(inside, dtype=np.int8) > 0
    change[offsets[rows]] = True
    first = np.flatnonzero(inside & change)
    stop = np.flatnonzero(inside[:-1] & (change[1:] | ~inside[1:]))
    return np.searchsorted(offsets, first, "right") - 1, first, stop, anchor[first]


def _named_runs(batches: Iterator[pa.RecordBatch], length: int, window: int, by_word: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, at = batch.column(0).to_numpy(), 0
        for data, offsets in runs(batch.column(1)):
            if by_word:
                data, offsets, _, _ = _word_codes(data, offsets)
            row, first, last, anchor = _anchor_runs(data, offsets, length, window)
            own, at = ids[at:at + len(offsets) - 1], at + len(offsets) - 1
            if len(row):
                name, back = SubstringHasher(data), anchor - first
                core = name(anchor, anchor + length - window + 1)
                hull = mix(name(first, last + length) + back.astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(core.view(np.int64)), pa.array(hull.view(np.int64)), pa.array(own[row]),
                     pa.array((first - offsets[row]).astype(np.int32)), pa.array(back.astype(np.int16)),
                     pa.array((last - first + 1).astype(np.int16))], ["core", "hull", "id", "first", "back", "starts"])


def _edge_suffixes(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """For the open runs of a text: the bytes before the anchor, nearest first, and those from it on."""
    for batch in batches:
        for text, parts, id_ in zip(*(batch.column(c) for c in ("text", "open", "id")), strict=True):
            data, out = unpack(text.as_py()), []
            for p in parts.as_py():
                anchor, low = p["first"] + p["back"], p["back"] - p["starts"] + 1
                out.append({"core": p["core"], "low": low, "high": p["back"], "id": id_.as_py(), "first": p["first"],
                            "back": p["back"], "many": p["many"], "left": data[p["first"]:anchor][::-1],
                            "right": data[anchor:anchor + length - low]})
            yield pa.RecordBatch.from_pylist(out, schema=pa.schema(
                [("core", pa.int64()), ("low", pa.int16()), ("high", pa.int16()), ("id", pa.int64()), ("first", pa.int32()),
                 ("back", pa.int16()), ("many", pa.bool_()), ("left", pa.binary()), ("right", pa.binary())]))


def _bytes(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Binary values as rows of a table, filled up with zeros."""
    values = column.to_pylist()
    return np.frombuffer(b"".join(v.ljust(width, b"\0") for v in values), np.uint8).reshape(len(values), width)


def _induced(rows: pa.Table, length: int, window: int) -> pa.RecordBatch:
    """Spans of repeated strings among suffixes that are sorted by core and then by content."""
    core, low, high, first, back = (rows[c].to_numpy() for c in ("core", "low", "high", "first", "back"))
    right, left = _bytes(rows["right"], length), _bytes(rows["left"], window)
    same = right[1:] == right[:-1]
    common = np.where(same.all(axis=1), length, same.argmin(axis=1))
    common[core[1:] != core[:-1]] = -1
    weight = 1 + rows["many"].to_numpy(zero_copy_only=False)
    # Classes of equal bytes to the left of the anchor, and the rows that can still repeat.
    kin = np.cumsum(np.concatenate([[0], common < 0]))
    live = np.arange(len(core))
    found = []
    for step in range(int(high.max()) + 1):
        if step:
            kin_live = kin[live] * 256 + left[live, step - 1]
            _, kin_live, seen = np.unique(kin_live, return_inverse=True, return_counts=True)
            stays = (seen[kin_live] > 1) & (high[live] >= step)
            live, kin_live = live[stays], kin_live[stays]
            kin[live] = kin_live
        if not len(live):
            break
        # Neighbours that share all bytes up to the string's end are in one block of the sorted order.
        block = np.cumsum(np.concatenate([[0], common < length - step]))[live]
        now = live[(low[live] <= step) & (high[live] >= step)]
        key = (block * (len(core) + 1) + kin[live])[(low[live] <= step) & (high[live] >= step)]
        _, place = np.unique(key, return_inverse=True)
        repeated = now[np.bincount(place, weight[now])[place] > 1] if len(now) else now
        found.append((repeated, np.full(len(repeated), step)))
    row, step = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((step, row))
    row, step = row[order], step[order]
    begins = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(step, prepend=-9) != 1))
    ends = np.append(begins[1:], len(row))[:len(begins)] - 1
    anchor = first[row[begins]] + back[row[begins]]
    return pa.RecordBatch.from_arrays(
        [pa.array(rows["id"].to_numpy()[row[begins]]), pa.array((anchor - step[ends]).astype(np.int32)),
         pa.array((anchor - step[begins] + length).astype(np.int32))], ["id", "start", "end"])


def _solved(batches: Iterator[pa.RecordBatch], length: int, window: int) -> Iterator[pa.RecordBatch]:
    """Take whole cores from the sorted rows and induce them, some thousand rows at a time."""
    held: pa.Table | None = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if held is None else pa.concat_tables([held, rows])
        core = rows["core"].to_numpy()
        earlier = np.flatnonzero(core != core[-1]) if len(core) >= GROUP_ROWS // 4 else core[:0]
        if len(earlier):
            yield _induced(rows.slice(0, int(earlier[-1]) + 1), length, window)
            rows = rows.slice(int(earlier[-1]) + 1)
        held = rows
    if held is not None and held.num_rows:
        yield _induced(held, length, window)


def _halves(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Split the starts of each row in two, each half named by the longer core that its strings share."""
    for batch in batches:
        out = []
        for r in batch.to_pylist():
            middle = (r["head"] + r["tail"]) // 2
            for a, b in ((r["head"], middle), (middle + 1, r["tail"])):
                if max(a, r["low"]) <= min(b, r["high"]):
                    text = np.frombuffer(r["left"][:a][::-1] + r["right"][:length - b], np.uint8)
                    name = SubstringHasher(text)(np.array([0]), np.array([len(text)])) + np.uint64(a * 1000 + b)
                    out.append(r | {"core": int(mix(name).view(np.int64)[0]), "head": a, "tail": b,
                                    "low": max(a, r["low"]), "high": min(b, r["high"])})
        yield pa.RecordBatch.from_pylist(out, schema=batch.schema)


def repeated_spans(texts: DataFrame, group_rows: int = GROUP_ROWS, length: int = LENGTH) -> DataFrame:
    """Merged byte spans of each text's repeated strings: id, spans (array of start and end).

    ``texts`` has ``id``, a long that names the text, and ``text``, which
    may be binary.  Texts under ``length`` bytes and texts without a repeat
    have no row.
    """

    @F.arrow_udf(_SPANS)
    def joined(column: pa.Array) -> pa.Array:
        return pa.array([_merged(spans) for spans in column], _SPANS_ARROW)

    return _sorted_spans(texts, group_rows, length).select("id", joined("spans").alias("spans"))


def _sorted_spans(texts: DataFrame, group_rows: int = GROUP_ROWS, length: int = LENGTH, by_word: bool = False) -> DataFrame:
    """Spans of each text's repeated strings in order, not merged; with ``by_word``, those of its word codes."""
    window = length * WINDOW // LENGTH
    # The joins would add this test to one use of the counts only, and the other could not share their shuffle.
    named = texts.mapInArrow(partial(_named_runs, length=length, window=window, by_word=by_word), _RUNS).where("core is not null and hull is not null")
    hulls = named.groupBy("core", "hull").agg(F.count("*").alias("n"))
    cores = hulls.groupBy("core").agg(F.sum("n").alias("seen"), F.count("*").alias("hulls")).where("seen > 1")
    judged = checkpoint(named.join(hulls.join(cores, "core").select("core", "hull", "n", "hulls"), ["core", "hull"]))

    whole = judged.where("n > 1").select("id", F.col("first").alias("start"), (F.col("first") + F.col("starts") - 1 + length).alias("end"))
    # One suffix speaks for each hull of a core that has several.
    run = F.struct("id", "first", "back", "starts")
    open_runs = (judged.where("hulls > 1").groupBy("core", "hull").agg(F.min(run).alias("r"), F.first("n").alias("n"))
                 .groupBy("r.id").agg(F.collect_list(F.struct(
                     "core", "r.first", "r.back", "r.starts", (F.col("n") > 1).alias("many"))).alias("open")))
    packed_texts = texts.select("id", packed(word_codes(F.col("text")) if by_word else F.col("text")).alias("text"))
    edges = checkpoint(packed_texts.join(open_runs, "id").dropDuplicates(["id"]).select("id", "text", "open")
                       .mapInArrow(partial(_edge_suffixes, length=length), _EDGES)
                       .withColumns({"head": F.lit(0).cast("short"), "tail": F.lit(window - 1).cast("short")}))
    spans = whole
    while True:
        sizes = edges.groupBy("core").agg(F.count("*").alias("rows"))
        large = sizes.where(F.col("rows") > group_rows).select("core")
        more = bool(large.take(1))
        small = edges.join(large, "core", "left_anti") if more else edges
        spans = spans.unionByName(small.repartition("core").sortWithinPartitions("core", "right").drop("head", "tail")
                                  .mapInArrow(partial(_solved, length=length, window=window), "id long, start int, end int"))
        if not more:
            break
        crowded = edges.join(large, "core")
        # All strings of a core that is as long as a string are equal, so a crowd of them needs no sorting.
        at = F.col("first") + F.col("back") - F.col("low")
        spans = spans.unionByName(crowded.where("head = tail").select("id", at.alias("start"), (at + length).alias("end")))
        split = crowded.where("head < tail").select(edges.columns)
        edges = checkpoint(split.mapInArrow(partial(_halves, length=length), edges.schema))
    return spans.groupBy("id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))


def _merged(spans: pa.Scalar) -> list[dict[str, int]]:
    """Join the overlapping and touching spans of a sorted list."""
    start, end = (np.asarray(spans.values.field(i)) for i in (0, 1))
    reach = np.maximum.accumulate(end)
    begins = np.flatnonzero(np.concatenate([[True], start[1:] > reach[:-1]]))
    ends = reach[np.append(begins[1:], len(start)) - 1]
    return [{"start": int(a), "end": int(b)} for a, b in zip(start[begins], ends, strict=True)]


def _word_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Codes of the words of a run: bytes, row offsets, and where a cut that starts or ends at each byte does so in ``data``.

    Cuts take whole words and the white space behind them.
    """
    starts, ends, first = words(data, offsets)
    long = ends - starts > LONGEST_WORD
    width = np.where(long, ends - starts, WORD_BYTES)
    at = np.concatenate([[0], np.cumsum(width)])
    word = np.repeat(np.arange(len(starts)), width)
    inside = np.arange(at[-1]) - at[word]
    names = SubstringHasher(data)(starts, ends).view(np.uint8).reshape(-1, 8)
    follows = np.append(starts[1:], len(data))[:len(starts)]
    own = starts[word] + np.where(long[word], inside, 0)
    codes = np.where(long[word], data[own], names[word, inside % 8]) if len(word) else data[:0]
    begin = np.where(long[word] | (inside == 0), own, follows[word])
    return codes.astype(np.uint8), at[first], begin, own


def word_codes(text: Column) -> Column:
    """A text with ``WORD_BYTES`` bytes for each word, whatever its length; white space has none."""

    @F.arrow_udf("binary")
    def coded(texts: pa.Array) -> pa.Array:
        out = []
        for data, offsets in runs(texts):
            codes, at, _, _ = _word_codes(data, offsets)
            out += [codes[a:b].tobytes() for a, b in zip(at[:-1], at[1:], strict=True)]
        return pa.array(out, pa.binary())

    return coded(text)


def _in_text(spans: list[dict[str, int]], text: bytes) -> list[dict[str, int]]:
    """Spans of a text's word codes as byte spans of the text itself."""
    data = np.frombuffer(text, np.uint8)
    _, _, begin, end = _word_codes(data, np.array([0, len(data)]))
    end = np.append(end, len(data))
    return [{"start": int(begin[s["start"]]), "end": int(end[s["end"]])} for s in spans]


def _cut(text: Column, spans: Column, by_word: bool) -> Column:
    """A packed text as it was, its merged spans and, if it has any, the bytes outside of them.

    One function does it all: each further one in a row of Python functions
    keeps a worker of its own, with its own memory, for every running task.
    """

    @F.arrow_udf(f"struct<text: string, spans: {_SPANS}, kept: binary, kept_text: string>")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        whole, cuts, kept = [], [], []
        for value, sorted_spans in zip(texts, found, strict=True):
            data, left, at = unpack(value.as_py()) if value.is_valid else None, [], 0
            own = _merged(sorted_spans) if sorted_spans.is_valid else []
            if own and by_word:
                own = _in_text(own, data)
            for span in own:
                left.append(data[at:span["start"]])
                at = span["end"]
            whole.append(data)
            cuts.append(own)
            kept.append(b"".join([*left, data[at:]]) if own else None)
        return pa.StructArray.from_arrays(
            [pa.array(whole, pa.binary()).cast(pa.string()), pa.array(cuts, _SPANS_ARROW), pa.array(kept, pa.binary()),
             pa.array([None if x is None else x.decode(errors="ignore") for x in kept], pa.string())],
            ["text", "spans", "kept", "kept_text"])

    return cut(text, spans)


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", n_words: int | None = None) -> DataFrame:
    """``docs`` with ``spans``, the repeated byte spans of each text, and ``kept``, its remaining bytes.

    ``kept_text`` holds these bytes as text, without the characters that a cut
    has split.

    A byte is repeated if a string of ``LENGTH`` bytes over it also starts
    anywhere else in the table, the same text included.  With ``n_words`` the
    string has so many words instead, whatever their lengths and the white
    space between them; ``WORD_BYTES`` bytes of writing without spaces count
    as a word.  A null text counts as empty, full copies of a row count as
    repeats of each other, and a row without repeats has an empty array.
    Columns with the names of results are replaced.
    """
    docs = docs.drop("spans", "kept", "kept_text")
    id_, by_word = F.xxhash64(F.col(key), F.col(text)), n_words is not None
    spans = _sorted_spans(docs.select(id_.alias("id"), F.col(text).alias("text")),
                          length=n_words * WORD_BYTES if by_word else LENGTH, by_word=by_word)
    small = docs.withColumns({"__id": id_, text: packed(F.col(text))})
    found = small.join(spans.withColumnRenamed("id", "__id"), "__id", "left").withColumn("__cut", _cut(F.col(text), F.col("spans"), by_word))
    whole = F.coalesce("__cut.text", F.lit(""))
    return found.withColumns({
        text: F.col("__cut.text"), "spans": F.col("__cut.spans"), "kept": F.coalesce("__cut.kept", whole.cast("binary")),
        "kept_text": F.coalesce("__cut.kept_text", whole)}).drop("__id", "__cut")

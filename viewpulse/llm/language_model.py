"""Score texts by a trigram language model with Katz backoff.

A word after two others has the discounted frequency of the three in training; where they were not found
together, its probability after the last one alone, times a backoff weight; and where that pair is new
too, its own frequency, times the pair's weight.

Texts are held as chunks of about a million tokens, each with its own numbering of words, so that what
moves between tasks is one entry for each distinct word or word pair of a chunk.  Words and pairs are
counted in tables partitioned by their hash, so a frequent word is no larger a task than a rare one.  With
the counts back, each chunk scores the pairs that training has seen and adds up what they take from each
preceding word; those sums meet once more to give the exact backoff weights of the pairs never seen.

Triples that occur once in training count as not seen, so a triple matters only if both of its pairs occur
twice or more.  Chunks send those that pass to the part of the triple's first two words, which thus has all
that follows these words, and so their backoff weight.  It sends each text the sum of what triples change.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from viewpulse.llm.shingles import mix, text_chunks, word_hashes
from viewpulse.llm.tables import stored, stored_by

CHUNK_TOKENS = 1_250_000
CHUNK_TEXTS = 60_000
HELD_TEXTS = 2_000_000
PART_BYTES = 8 << 20
KEY_BYTES = 6  # of a hash: of a billion words or pairs, a few thousand share one
KEY_MASK = np.uint64((1 << 8 * KEY_BYTES) - 1)
DISCOUNTED = 5
PLAIN, RISING, FEW = range(3)  # forms of packed numbers
FOLLOWER_BYTES = 5  # tells apart the words that follow the same two
TRIPLE_WIDTHS = (KEY_BYTES, 6, 6, 3, FOLLOWER_BYTES, 6, 4, 3, 2, 4)
TRIPLE_FORMS = (RISING, PLAIN, FEW, PLAIN, FEW, PLAIN, PLAIN, PLAIN, PLAIN, PLAIN)
STATISTICS, TRIPLES = -1, -2  # in place of a chunk's number
END = np.uint64(1)
ROWS = "part int, chunk long, data array<binary>"
SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def _pack(values: np.ndarray, width: int, form: int = PLAIN) -> bytes:
    """The lowest ``width`` bytes of whole numbers, place by place, compressed; their form and number come first.

    ``RISING`` numbers are kept as differences, and those that take ``FEW`` values as these and their places.
    """
    if form == FEW:
        found, place = np.unique(values, return_inverse=True)
        found = _pack(found, width, RISING)
        return bytes([FEW]) + len(found).to_bytes(4, "little") + found + _pack(place, 3)
    values = values.astype("<u8")
    values = np.diff(values, prepend=np.uint64(0)) if form == RISING else values
    places = values.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
    return bytes([form]) + len(values).to_bytes(4, "little") + pa.compress(places, codec="zstd", asbytes=True)


def _unpack(data: bytes, width: int) -> np.ndarray:
    form, count, data = data[0], int.from_bytes(data[1:5], "little"), data[5:]
    if form == FEW:
        return _unpack(data[:count], width)[_unpack(data[count:], 3).astype(np.int64)]
    out = np.zeros((count, 8), dtype=np.uint8)
    out[:, :width] = np.frombuffer(pa.decompress(data, count * width, codec="zstd", asbytes=True), dtype=np.uint8).reshape(width, -1).T
    out = out.view("<u8").ravel()
    return np.cumsum(out, dtype=np.uint64) if form == RISING else out


def _batch(rows: list[tuple[int, int, list[bytes]]]) -> pa.RecordBatch:
    part, chunk, data = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(chunk, pa.int64()), pa.array(data, pa.list_(pa.binary()))],
                                      names=["part", "chunk", "data"])


def _tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of texts: distinct words by falling frequency, the tokens' numbers, and the texts' ids, lengths and roles."""
    held: list[tuple[np.ndarray, ...]] = []
    number = TaskContext.get().partitionId() << 32

    def chunk() -> pa.RecordBatch:
        nonlocal number
        tokens, ids, lengths, trained = (np.concatenate(c) for c in zip(*held))
        words, place, counts = np.unique(tokens, return_inverse=True, return_counts=True)
        order = np.argsort(-counts, kind="stable")
        rank = np.empty(len(order), dtype=np.uint64)
        rank[order] = np.arange(len(order))
        number += 1
        held.clear()
        return _batch([(0, number, [_pack(words[order], KEY_BYTES), _pack(rank[place], 3), ids.tobytes(), _pack(lengths, 4), trained.tobytes()])])

    for batch in batches:
        ids, trained = batch.column(0).to_numpy(), batch.column(2).to_numpy(zero_copy_only=False)
        for row, data, bounds in text_chunks(batch.column(1)):
            words, first = word_hashes(data, bounds)
            texts = len(first) - 1
            tokens = np.full(len(words) + texts, END)
            tokens[np.arange(len(words)) + np.repeat(np.arange(texts), np.diff(first))] = words & KEY_MASK
            held.append((tokens, ids[row:row + texts], np.diff(first) + 1, trained[row:row + texts]))
            if sum(len(h[0]) for h in held) >= CHUNK_TOKENS or sum(len(h[1]) for h in held) >= CHUNK_TEXTS - 4096:
                yield chunk()
    if held:
        yield chunk()


def _open(data: list[bytes]) -> tuple[np.ndarray, ...]:
    """Words, tokens, preceding tokens, ids, lengths and roles of a chunk.

    Each text ends with a token of its own, which also precedes the next text's first word.
    """
    words, tokens, lengths = _unpack(data[0], KEY_BYTES), _unpack(data[1], 3).astype(np.int64), _unpack(data[3], 4).astype(np.int64)
    before = np.append(np.flatnonzero(words == END)[:1], tokens[:-1])
    return words, tokens, before, np.frombuffer(data[2], np.int64), lengths, np.frombuffer(data[4], bool)


def _pairs(words: np.ndarray, tokens: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, ...]:
    """First and second word and key of a chunk's distinct word pairs, and each token's pair."""
    pair, place = np.unique(before * len(words) + tokens, return_inverse=True)
    first, second = pair // len(words), pair % len(words)
    return first, second, mix(mix(words[first]) + words[second]) & KEY_MASK, place


def _spans(keys: np.ndarray, parts: int) -> Iterator[tuple[int, int, int]]:
    """Parts that ascending keys fall into, with the first and the last place (exclusive) of each."""
    half = np.uint64(4 * KEY_BYTES)
    found, begin = np.unique(((keys >> half) * np.uint64(parts)) >> half, return_index=True)
    return zip(found.tolist(), begin.tolist(), [*begin[1:].tolist(), len(keys)])


def _count_messages(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """A chunk's training counts of words for each part, and those of word pairs for as many further parts."""
    for batch in batches:
        for chunk, data in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            words, tokens, before, _, lengths, trained = _open(data)
            learnt = np.repeat(trained, lengths)
            _, _, pairs, place = _pairs(words, tokens, before)
            rows = []
            for shift, keys, said in ((0, words, tokens), (parts, pairs, place)):
                order = np.argsort(keys, kind="stable")
                keys, counts = keys[order], np.bincount(said[learnt], minlength=len(keys))[order]
                rows += [(shift + part, chunk, [_pack(keys[a:b], KEY_BYTES, RISING), _pack(counts[a:b], 4)]) for part, a, b in _spans(keys, parts)]
            yield _batch(rows)


def _total_counts(parts: int) -> Callable[[pa.Table], pa.Table]:
    """Total counts of a part's words or pairs, for each chunk that has them; statistics in a row of their own.

    The lowest bit of an answer tells one chunk for each word or pair that it speaks for it.
    """
    def count(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        part, data = table["part"][0].as_py(), table["data"].to_pylist()
        keys = [_unpack(d[0], KEY_BYTES) for d in data]
        found, first, place = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        totals = np.bincount(place, weights=np.concatenate([_unpack(d[1], 4) for d in data])).astype(np.int64)
        answers = 2 * totals[place]
        answers[first] += 1
        edges = np.cumsum([0, *map(len, keys)])
        rows = [(part, chunk, [_pack(answers[a:b], 6)]) for chunk, a, b in zip(table["chunk"].to_pylist(), edges, edges[1:])]
        about = (np.array([totals.sum(), (totals > 0).sum(), totals[found == END].sum()]) if part < parts
                 else np.bincount(np.minimum(totals, DISCOUNTED + 2), minlength=DISCOUNTED + 3))
        return pa.Table.from_batches([_batch([*rows, (part, STATISTICS, [about.astype(np.int64).tobytes()])])])

    return count


def good_turing(found: np.ndarray) -> np.ndarray:
    """Discounts for counts from 0 to ``DISCOUNTED`` + 1 (the last for all higher ones).

    ``found[r]`` is how many pairs occur ``r`` times.  Where the estimate is no proper discount, as in
    a small corpus, half a count is taken off instead.
    """
    out = np.ones(DISCOUNTED + 2)
    least = (DISCOUNTED + 1) * found[DISCOUNTED + 1] / max(found[1], 1)
    for r in range(1, DISCOUNTED + 1):
        estimate = ((r + 1) * found[r + 1] / (r * max(found[r], 1)) - least) / (1 - least) if least < 1 else 0.0
        out[r] = estimate if 0 < estimate < 1 else (r - 0.5) / r
    return out


def triple_discounts(found: np.ndarray, once: int) -> np.ndarray:
    """Discounts for triples, of which ``once`` occur a single time: those lose all of their count to the unseen."""
    found = found.copy()
    found[1] = once
    out = good_turing(found)
    out[1] = 0
    return out


def half_counts(count: np.ndarray) -> np.ndarray:
    """Counts with half a count added, in halves: whole numbers, which add up exactly and take little room."""
    return 2 * count + 1


def _unigram(halves: np.ndarray, learnt_tokens: int, vocabulary: int) -> np.ndarray:
    """Probability of words by their half counts, one unknown word included."""
    return halves / (2 * learnt_tokens + vocabulary + 1)


def seen_probability(count: np.ndarray, head_count: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    """Discounted relative frequency after the preceding words; half a count of these is always left for the unseen."""
    return discounts[np.minimum(count, DISCOUNTED + 1)] * count / (head_count + 0.5)


def _triple_messages(words: np.ndarray, tokens: np.ndarray, lengths: np.ndarray, trained: np.ndarray, known: np.ndarray,
                     keys: np.ndarray, last: np.ndarray, place: np.ndarray, count: np.ndarray, parts: int) -> Iterator[tuple[int, list[bytes]]]:
    """What each part needs to know of a chunk's triples: the first two words, which words follow them, and in which texts.

    The first two words must occur twice in training.  Followers that can't form a repeated triple with them are
    sent as one, without a name, and counts of words only where a follower has one.  ``last`` is the second word of
    each pair.
    """
    later = np.ones(len(tokens), bool)
    later[np.cumsum(lengths) - lengths] = False
    later[1:] &= count[place[:-1]] > 1
    at = np.flatnonzero(later)
    if not len(at):
        return
    heads = np.unique(place[at - 1])
    heads = heads[np.argsort(keys[heads], kind="stable")]
    rank = np.empty(len(keys), np.int64)
    rank[heads] = np.arange(len(heads))
    named = count[place[at]] > 1
    follower, owner = np.unique(rank[place[at - 1]] * (len(words) + 1) + np.where(named, tokens[at] + 1, 0), return_inverse=True)
    said = np.bincount(owner[named & np.repeat(trained, lengths)[at]], minlength=len(follower))
    paired = np.zeros(len(follower), np.int64)
    paired[owner[named]] = count[place[at[named]]]
    text, often = np.unique(owner * len(lengths) + np.repeat(np.arange(len(lengths)), lengths)[at], return_counts=True)
    owner, text = text // len(lengths), text % len(lengths)
    head, follower = follower // (len(words) + 1), follower % (len(words) + 1)
    names = np.append(np.uint64(0), words & np.uint64((1 << 8 * FOLLOWER_BYTES) - 1))[follower]
    spoken = np.bincount(head, follower > 0, len(heads)) > 0
    before, middle = count[heads] * spoken, known[last[heads]] * spoken
    for part, a, b in _spans(keys[heads], parts):
        low, high = np.searchsorted(head, [a, b])
        begin, end = np.searchsorted(owner, [low, high])
        columns = (keys[heads[a:b]], before[a:b], middle[a:b], np.bincount(head[low:high] - a, minlength=b - a),
                   names[low:high], paired[low:high], said[low:high], np.bincount(owner[begin:end] - low, minlength=high - low),
                   text[begin:end], often[begin:end])
        yield part, [_pack(*column) for column in zip(columns, TRIPLE_WIDTHS, TRIPLE_FORMS)]


def _score_seen(parts: int, learnt_tokens: int, vocabulary: int, discounts: np.ndarray) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The texts of a chunk, scored but for backoff weights, and for each part what those need.

    That is, for the chunk's preceding words: the probabilities of seen pairs and the half counts of their second
    words added up, over the pairs that this chunk speaks for, and which texts ask how often for the weight.
    Triples go to as many further parts.
    """
    def score(chunks: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = chunks["chunk"][0].as_py()
        words, tokens, before, ids, lengths, trained = _open(chunks["data"][0].as_py())
        first, second, keys, place = _pairs(words, tokens, before)
        told = np.concatenate([_unpack(d[0], 6) for d in answers.sort_by("part")["data"].to_pylist()]).astype(np.int64)
        known, count = np.empty(len(words), np.int64), np.empty(len(keys), np.int64)
        order = np.argsort(words, kind="stable")
        known[order], count[np.argsort(keys, kind="stable")] = told[:len(words)] >> 1, told[len(words):]
        speaks, count = (count & 1 == 1) & (count > 1), count >> 1

        lower, begin = _unigram(half_counts(known), learnt_tokens, vocabulary), np.cumsum(lengths) - lengths
        direct = seen_probability(count, known[first], discounts)
        logs = np.log10(np.where(count > 0, direct, lower[second]))
        texts = [ids.tobytes(), lengths.tobytes(), np.add.reduceat((known > 0)[tokens].astype(np.int64), begin).tobytes(),
                 np.add.reduceat(np.log10(lower)[tokens], begin).tobytes(), trained.tobytes(), np.add.reduceat(logs[place], begin).tobytes()]
        rows = [(chunk % parts, chunk, texts)]

        unseen = np.flatnonzero(count[place] == 0)
        needed = np.bincount(first[speaks], minlength=len(words)) + np.bincount(before[unseen], minlength=len(words)) > 0
        heads = order[needed[order]]
        at = np.empty(len(words), np.int64)
        at[heads] = np.arange(len(heads))
        seen, halves = (np.bincount(first[speaks], p[speaks], len(words))[heads] for p in (direct, half_counts(known)[second]))
        taken = np.stack([seen.view(np.uint64), halves.astype(np.uint64)])
        text = np.repeat(np.arange(len(ids)), lengths)[unseen]
        asked, often = np.unique(at[before[unseen]] * len(ids) + text, return_counts=True)
        asked, text = asked // len(ids), asked % len(ids)
        for part, a, b in _spans(words[heads], parts):
            low, high = np.searchsorted(asked, [a, b])
            rows.append((part, chunk, [_pack(words[heads[a:b]], KEY_BYTES, RISING), _pack(taken[:, a:b].ravel(), 8),
                                       _pack(asked[low:high] - a, 4), _pack(text[low:high], 2), _pack(often[low:high], 4)]))
        rows += [(parts + part, chunk, data) for part, data in
                 _triple_messages(words, tokens, lengths, trained, known, keys, second, place, count, parts)]
        return pa.Table.from_batches([_batch(rows)])

    return score


def backoff_weights(seen: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """What seen pairs leave of a preceding word's probability, for each part of the unseen words' own probability."""
    return (1 - seen) / (1 - lower)


def _weigh_unseen(parts: int, learnt_tokens: int, vocabulary: int, discounts: np.ndarray) -> Callable[[pa.Table], pa.Table]:
    return lambda table: (_weigh_pairs(table, learnt_tokens, vocabulary) if table["part"][0].as_py() < parts
                          else _count_triples(table, discounts))


def _weigh_pairs(table: pa.Table, learnt_tokens: int, vocabulary: int) -> pa.Table:
    """For each text, the logarithms of the backoff weights that it asks for, added up."""
    rows = list(zip(table["part"].to_pylist(), table["chunk"].to_pylist(), table["data"].to_pylist()))
    out, sent = [r for r in rows if len(r[2]) == 6], sorted((r for r in rows if len(r[2]) == 5), key=lambda r: r[1])
    if sent:
        heads = [_unpack(d[0], KEY_BYTES) for _, _, d in sent]
        _, place = np.unique(np.concatenate(heads), return_inverse=True)
        seen, halves = np.concatenate([_unpack(d[1], 8).reshape(2, -1) for _, _, d in sent], axis=1)
        lower = _unigram(np.bincount(place, halves), learnt_tokens, vocabulary)
        weights = np.log10(backoff_weights(np.bincount(place, seen.view(np.float64)), lower))[place]
        at = 0
        for (part, chunk, (_, _, asked, text, often)), told in zip(sent, heads):
            asked = _unpack(asked, 4).astype(np.int64)
            if len(asked):
                found, where = np.unique(_unpack(text, 2), return_inverse=True)
                out.append((part, chunk, [_pack(found, 2), np.bincount(where, _unpack(often, 4) * weights[at + asked]).tobytes()]))
            at += len(told)
    return pa.Table.from_batches([_batch(out)]) if out else table.slice(0, 0)


def _count_triples(table: pa.Table, discounts: np.ndarray) -> pa.Table:
    """Count a part's triples and lay out what their own discounts are still needed for.

    That is, for each two words with repeated triples: these triples' tokens by count, the words' own count, and the
    followers' probabilities after one word.  Then for each chunk: which texts ask how often for which discount or
    backoff weight, and what repeated triples otherwise change in a text's score.
    """
    table = table.sort_by("chunk")
    part, data = table["part"][0].as_py(), table["data"].to_pylist()
    column = lambda i: np.concatenate([_unpack(d[i], TRIPLE_WIDTHS[i]) for d in data])
    heads, head = np.unique(column(0), return_inverse=True)
    before, last = np.zeros((2, len(heads)), np.int64)
    for counts, sent in ((before, column(1)), (last, column(2))):
        counts[head[sent > 0]] = sent[sent > 0]
    head, names = np.repeat(head, column(3).astype(np.int64)), column(4)
    _, first, triple = np.unique(mix(mix(heads[head]) + names), return_index=True, return_inverse=True)
    total = np.bincount(triple, column(6)).astype(np.int64)
    lower = seen_probability(column(5)[first].astype(np.int64), last[head[first]], discounts)
    owner, repeated = head[first], total > 1
    kind = np.minimum(total, DISCOUNTED + 1)
    spoken = np.bincount((kind * len(heads) + owner)[repeated], total[repeated], (DISCOUNTED + 2) * len(heads)).reshape(-1, len(heads))
    live = spoken.any(0)
    asked = np.where(repeated, kind, np.where(live, DISCOUNTED + 1 + np.cumsum(live), 0)[owner])
    change = np.zeros(len(total))
    change[repeated] = np.log10(total[repeated] / (before[owner[repeated]] + 0.5) / lower[repeated])
    out = [spoken[:, live].tobytes(), before[live].tobytes(), np.bincount(owner[repeated], lower[repeated], len(heads))[live].tobytes()]

    triple, at = np.repeat(triple, column(7).astype(np.int64)), 0
    for chunk, sent in zip(table["chunk"].to_pylist(), data):
        text, often = _unpack(sent[8], 2).astype(np.int64), _unpack(sent[9], 4).astype(np.int64)
        which, at = triple[at:at + len(text)], at + len(text)
        which, text, often = (v[asked[which] > 0] for v in (which, text, often))
        if len(which):
            texts, place = np.unique(text, return_inverse=True)
            wanted, where = np.unique(asked[which] * len(texts) + place, return_inverse=True)
            out += [chunk.to_bytes(8, "little"), _pack(texts, 2), np.bincount(place, often * change[which]).tobytes(),
                    _pack(wanted, 6), _pack(np.bincount(where, often), 4)]
    found = np.bincount(np.minimum(total[repeated], DISCOUNTED + 2), minlength=DISCOUNTED + 3)
    about = np.append(found, total[repeated].sum()).astype(np.int64)
    return pa.Table.from_batches([_batch([(part, TRIPLES, out), (part, STATISTICS, [about.tobytes()])])])


def _weigh_triples(batches: Iterator[pa.RecordBatch], discounts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For each text, what triples change in its score, added up over the parts that a task reads."""
    known = np.log10(discounts, where=discounts > 0, out=np.zeros(len(discounts)))
    sums: dict[int, np.ndarray] = {}

    def told(part: int) -> pa.RecordBatch:
        rows = [(part, chunk, [_pack(np.arange(len(s)), 2), s.tobytes()]) for chunk, s in sums.items()]
        sums.clear()
        return _batch(rows)

    for batch in batches:
        for part, data in zip(batch.column(0).to_pylist(), batch.column(2)):
            data = data.as_py()
            before, lower = np.frombuffer(data[1], np.int64), np.frombuffer(data[2])
            seen = discounts @ np.frombuffer(data[0]).reshape(len(discounts), -1) / (before + 0.5)
            weights = np.concatenate([known, np.log10(backoff_weights(seen, lower))])
            for chunk, texts, change, wanted, often in zip(*(data[i::5] for i in range(3, 8))):
                chunk, texts, change = int.from_bytes(chunk, "little"), _unpack(texts, 2).astype(np.int64), np.frombuffer(change)
                wanted = _unpack(wanted, 6).astype(np.int64)
                total = sums.get(chunk, np.zeros(0))
                sums[chunk] = total = np.append(total, np.zeros(max(texts[-1] + 1 - len(total), 0)))
                total[texts] += change + np.bincount(wanted % len(change), _unpack(often, 4) * weights[wanted // len(change)], len(change))
            if sum(map(len, sums.values())) >= HELD_TEXTS:
                yield told(part)
    if sums:
        yield told(part)


def _add_up(learnt_tokens: int) -> Callable[[pa.Table], pa.Table]:
    def add(table: pa.Table) -> pa.Table:
        rows = table.sort_by("part")["data"].to_pylist()
        ids, lengths, seen, base, trained, score = next(r for r in rows if len(r) == 6)
        score = np.frombuffer(score).copy()
        for row in rows:
            if len(row) == 2:
                score[_unpack(row[0], 2).astype(np.int64)] += np.frombuffer(row[1])
        return pa.table({"doc_id": np.frombuffer(ids, np.int64), "held_out": ~np.frombuffer(trained, bool), "n_tokens": np.frombuffer(lengths, np.int64),
                         "n_known": np.frombuffer(seen, np.int64), "train_tokens": np.full(len(score), learnt_tokens), "base_score": np.frombuffer(base), "score": score})

    return add


def score_by_backoff(documents: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probability of every text, learnt from the documents that are not ``held_out``.

    Tokens are the words, A-Z in lower case, and one end for each text; null and empty texts are just
    that end.  Returns ``doc_id, held_out, n_tokens, n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (by word frequencies alone) and ``score``.  A null ``held_out`` counts as false, and rows
    without a ``doc_id`` are left out.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", (~F.coalesce(held_out, F.lit(False))).alias("trained"))
    texts = texts.where("doc_id is not null")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // PART_BYTES
    chunks = stored_by(texts.mapInArrow(_tokenise, ROWS), "token-chunks", "chunk", parts)
    counts = stored(chunks.mapInArrow(partial(_count_messages, parts=parts), ROWS).groupBy("part").applyInArrow(_total_counts(parts), ROWS), "token-counts")
    totals, found = np.zeros(3, np.int64), np.zeros(DISCOUNTED + 3, np.int64)
    for row in _statistics(counts):
        if row["part"] < parts:
            totals += np.frombuffer(row["data"][0], np.int64)
        else:
            found += np.frombuffer(row["data"][0], np.int64)
    learnt, vocabulary, texts_learnt = map(int, totals)
    discounts = good_turing(found)
    seen = (chunks.groupBy("chunk").cogroup(counts.where(F.col("chunk") != STATISTICS).groupBy("chunk"))
            .applyInArrow(_score_seen(parts, learnt, vocabulary, discounts), ROWS))
    scored = stored(seen.groupBy("part").applyInArrow(_weigh_unseen(parts, learnt, vocabulary, discounts), ROWS), "text-scores")
    repeated = sum((np.frombuffer(row["data"][0], np.int64) for row in _statistics(scored)), np.zeros(DISCOUNTED + 4, np.int64))
    changes = scored.where(F.col("chunk") == TRIPLES).mapInArrow(
        partial(_weigh_triples, discounts=triple_discounts(repeated[:-1], learnt - texts_learnt - int(repeated[-1]))), ROWS)
    return scored.where("chunk > 0").union(changes).groupBy("chunk").applyInArrow(_add_up(learnt), SCORES)


def _statistics(frame: DataFrame) -> Iterator[Row]:
    return frame.where(F.col("chunk") == STATISTICS).select("part", "data").toLocalIterator()

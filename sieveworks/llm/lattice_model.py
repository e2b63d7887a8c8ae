"""Language-model scores from a unigram vocabulary, summed over all segmentations.

A document is a sequence of words and one end.  Its probability is that of drawing
pieces that spell it, whatever the pieces are:

- a whole word seen in training, by its discounted count;
- a new word, spelled from the pieces of an existing subword vocabulary;
- a whole line seen at least twice in training, by its count;
- the end of the document.

Scores are learned for each group of documents, such as each language, and a document's
probability is the sum over the groups it may belong to, so its own group need not be
known.  The marginal probability of a word over all its spellings comes from a forward
recursion in log space.  The piece scores start from the order of the vocabulary and
are fitted to the corpus' distinct words by expectation maximisation.

Every distinct word is scored once.  A bounded table of the most frequent words is
sent to all tasks; only the other words of a document are shuffled to their scores.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sieveworks.llm.bpe import token_symbols, word_symbols
from sieveworks.llm.storage import stored

FITTING_ROUNDS = 3
MOST_GROUPS = 8             # the largest ones; all others form one more
FREQUENT_WORDS = 200_000    # sent to every task
LINE_WORDS = 3              # of a line that can be a piece, at least
LATTICE_BYTES = 400_000     # of words in one forward recursion


def held_out(doc_id: Column) -> Column:
    """A seventh of all ids, from which nothing is learned."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


class Vocabulary:
    """The pieces of a subword vocabulary, and where they occur in words."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        self.length = np.zeros(1 + max(model["vocab"].values()), np.int64)
        self.matches = ahocorasick.Automaton()
        for symbols, i in token_symbols(model["vocab"], model["end_of_word_suffix"]).items():
            self.length[i] = len(symbols)
            self.matches.add_word(symbols, i)
        self.matches.make_automaton()

    def occurrences(self, words: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        """For each word the pieces found in it, and the position of the last byte of each."""
        found = [list(self.matches.iter(word_symbols(w.as_py()))) for w in words]
        flat = np.fromiter(chain.from_iterable(chain.from_iterable(found)), np.int32).reshape(-1, 2)
        offsets = pa.array(np.cumsum([0] + [len(row) for row in found]), pa.int32())
        return tuple(pa.ListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(flat[:, c]))) for c in (1, 0))


@lru_cache(1)
def _vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Rows of a batch in slices of about ``LATTICE_BYTES`` of words (``key``); a longer word is a slice of its own."""
    until = np.cumsum(pc.binary_length(batch["key"]).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(batch):
        end = max(start + 1, int(np.searchsorted(until, (until[start - 1] if start else 0) + LATTICE_BYTES, "right")))
        yield batch.slice(start, end - start)
        start = end


class Lattice:
    """All ways to spell some words with pieces.

    ``words`` has ``key``, ``pieces`` and ``ends`` (see :meth:`Vocabulary.occurrences`).  There is a node before,
    between and after all bytes of a word, and an arc for each piece found in it.
    """

    def __init__(self, words: pa.RecordBatch, length: np.ndarray):
        self.first = np.concatenate([[0], np.cumsum(pc.binary_length(words["key"]).to_numpy(zero_copy_only=False).astype(np.int64) + 1)])
        self.word = np.repeat(np.arange(len(words)), words["pieces"].value_lengths().to_numpy())
        self.piece, self.end = (words[c].flatten().to_numpy().astype(np.int64) for c in ("pieces", "ends"))
        self.length = length
        self.target = self.first[self.word] + self.end + 1
        self.source = self.target - length[self.piece]

    @staticmethod
    def _sweep(reached: np.ndarray, source: np.ndarray, target: np.ndarray, score: np.ndarray, step: np.ndarray) -> None:
        """Log-space sums along arcs, all words at once, one position after the other."""
        order = np.lexsort((target, step))
        source, target, score, step = source[order], target[order], score[order], step[order]
        cuts = np.flatnonzero(np.diff(step, prepend=-1, append=np.iinfo(np.int64).max))
        for a, b in zip(cuts[:-1], cuts[1:]):
            to = target[a:b]
            starts = np.flatnonzero(np.diff(to, prepend=-1))
            reached[to[starts]] = np.logaddexp.reduceat(reached[source[a:b]] + score[a:b], starts)

    def log_probability(self, tables: np.ndarray) -> np.ndarray:
        """Natural log of each word's probability over all its spellings, a column for each row of piece scores."""
        columns = []
        for scores in tables:
            reached = np.full(self.first[-1], -np.inf)
            reached[self.first[:-1]] = 0
            self._sweep(reached, self.source, self.target, scores[self.piece], self.end)
            columns.append(reached[self.first[1:] - 1])
        return np.column_stack(columns)

    def expected_pieces(self, scores: np.ndarray, some: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the spellings of ``some`` of the words."""
        arcs = np.flatnonzero(some[self.word])
        word, piece, end, source, target = (x[arcs] for x in (self.word, self.piece, self.end, self.source, self.target))
        score = scores[piece]
        ahead, behind = np.full(self.first[-1], -np.inf), np.full(self.first[-1], -np.inf)
        ahead[self.first[:-1]] = 0
        behind[self.first[1:] - 1] = 0
        self._sweep(ahead, source, target, score, end)
        start = end + 1 - self.length[piece]
        self._sweep(behind, target, source, score, start.max(initial=0) - start)
        whole = ahead[self.first[1:] - 1][word]
        return np.bincount(piece, np.exp(ahead[source] + score + behind[target] - whole), len(self.length))


def _line_digests(data: bytes) -> Iterator[tuple[bytes, bytes]]:
    """Digest and words of each line that is long enough to be a piece."""
    for line in data.split(b"\n"):
        words = line.split()
        if len(words) >= LINE_WORDS:
            line = b" ".join(words)
            yield xxhash.xxh128_digest(line), line


def _lower(text: pa.Scalar) -> bytes:
    """A text in UTF-8 with A-Z in lower case."""
    return (text.as_py() or "").encode().lower()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with their counts in the training texts of each group, added up per batch."""
    for batch in batches:
        trained: dict[int | None, Counter] = {None: Counter()}
        for text, group in zip(batch["text"], batch["group"].to_pylist()):
            trained.setdefault(group, Counter()).update(_lower(text).split())
        for group, n in trained.items():
            counts = pa.array([0] * len(n) if group is None else list(n.values()), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(list(n), pa.binary()), pa.array([group] * len(n), pa.int32()), counts],
                                             ["key", "group", "trained"])


def _count_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines with their counts, added up per batch."""
    for batch in batches:
        n = Counter(pair for text in batch["text"] for pair in _line_digests(_lower(text)))
        yield pa.RecordBatch.from_arrays(
            [pa.array([k for k, _ in n], pa.binary()), pa.array([line for _, line in n], pa.binary()), pa.array(list(n.values()), pa.int64())],
            ["key", "text", "trained"])


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """A column of equally long arrays as a matrix."""
    return column.flatten().to_numpy().reshape(-1, width)


def with_pieces(words: DataFrame, path: str) -> DataFrame:
    """``words`` (``key``, ``trained``, ``n``) with the pieces found in each, for all later rounds."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in (s for batch in batches for s in slices(batch)):
            yield pa.RecordBatch.from_arrays([*some.columns, *_vocabulary(path).occurrences(some["key"])], [*some.schema.names, "pieces", "ends"])

    return words.select("key", "trained", "n").mapInArrow(find, "key binary, trained array<long>, n long, pieces array<int>, ends array<int>")


def fit_pieces(words: DataFrame, groups: int, length: np.ndarray) -> np.ndarray:
    """Log probabilities of the vocabulary's pieces, a row for each group, fitted to its distinct words.

    ``words`` are those of :func:`with_pieces`, with the word's count in each group in ``trained``, and
    ``length`` is that of each piece.
    """
    tables = np.tile(-np.log(np.arange(len(length)) + 2.0), (groups, 1))
    for _ in range(FITTING_ROUNDS):
        tables -= np.log(np.exp(tables).sum(1, keepdims=True))

        def expect(batches: Iterator[pa.RecordBatch], tables: np.ndarray = tables) -> Iterator[pa.RecordBatch]:
            total = np.zeros(tables.shape)
            for some in (s for batch in batches for s in slices(batch)):
                lattice, trained = Lattice(some, length), _matrix(some["trained"], groups)
                for g in range(groups):
                    total[g] += lattice.expected_pieces(tables[g], trained[:, g] > 0)
            group, piece = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(group), pa.array(piece), pa.array(total[group, piece])], ["group", "piece", "n"])

        # At most one row for each group and piece.
        fitted = (words.select("key", "trained", "pieces", "ends").mapInArrow(expect, "group long, piece long, n double")
                  .groupBy("group", "piece").agg(F.sum("n").alias("n")).toArrow())
        total = np.full(tables.shape, 0.01)
        total[fitted["group"].to_numpy(), fitted["piece"].to_numpy()] += fitted["n"].to_numpy()
        tables = np.log(total / total.sum(1, keepdims=True))
    return tables


def _least_frequent(words: DataFrame) -> int:
    """The lowest count above which there are at most ``FREQUENT_WORDS`` words.

    Counts are looked at in steps of a sixteenth of a doubling, a few hundred at most.
    """
    step = F.floor(16 * F.log2("n"))
    steps = words.groupBy(step.alias("step")).agg(F.min("n").alias("least"), F.count("*").alias("words")).collect()
    least, total = 1 << 62, 0
    for row in sorted(steps, reverse=True):
        total += row.words
        if total > FREQUENT_WORDS:
            break
        least = row.least
    return least


def score_documents(docs: DataFrame, vocabulary: str, group: str | None = None) -> DataFrame:
    """Log10 probabilities of documents under the lattice model and under plain word counts.

    ``docs`` has ``doc_id`` and ``text``; a null text is empty.  Both models learn
    from all documents that :func:`held_out` leaves.  ``group`` names a column by
    which training documents are told apart; scoring does not look at it.  A-Z
    count as lower case.  Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and
    the end), ``n_known`` (those seen in training), ``train_tokens``, ``base_score``
    (add-one counts with one class for all unknown words) and ``score``.
    """
    spark = docs.sparkSession
    of = F.col(group).cast("string") if group else F.lit("all")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", held_out(F.col("doc_id")).alias("held_out"), of.alias("of"))
    trained_on = texts.where("not held_out").groupBy("of").agg(F.count("*").alias("n"))
    ends = trained_on.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    large = trained_on.where("of is not null").orderBy(F.desc("n"), "of").limit(MOST_GROUPS).collect()
    sizes = [r.n for r in large] + [ends - sum(r.n for r in large)]
    if len(sizes) > 1 and not sizes[-1]:
        sizes.pop()
    groups = len(sizes)
    number = F.lit(groups - 1)
    for g, row in enumerate(large):
        number = F.when(F.col("of") == row.of, g).otherwise(number)
    texts = texts.withColumn("group", F.when(~F.col("held_out"), number).cast("int")).drop("of")

    # Scoring a word takes far more time than bytes, so the table is spread by count.
    spread = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    in_group = F.array(*[F.coalesce(F.sum(F.when(F.col("group") == g, F.col("trained"))), F.lit(0)) for g in range(groups)])
    counted = (texts.select("text", "group").mapInArrow(_count_words, "key binary, group int, trained long")
               .groupBy("key").agg(in_group.alias("trained"), F.sum("trained").alias("n")).repartition(spread))
    words = stored(with_pieces(counted, vocabulary), "word-counts")
    lines = stored(texts.where("not held_out").select("text").mapInArrow(_count_lines, "key binary, text binary, trained long")
                   .groupBy("key").agg(F.min("text").alias("text"), F.sum("trained").alias("trained"))
                   .where("trained >= 2"), "line-counts")

    known = words.where("n > 0")
    types, tokens = known.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    per_group = [f(F.col("trained")[g]) for f in (
        lambda n: F.coalesce(F.sum(n), F.lit(0)), lambda n: F.count_if(n > 0), lambda n: F.count_if(n == 1), lambda n: F.count_if(n == 2),
    ) for g in range(groups)]
    group_tokens, group_types, once, twice = np.array(known.agg(*per_group).first(), float).reshape(4, groups)
    in_lines = lines.agg(F.coalesce(F.sum("trained"), F.lit(0))).first()[0]
    train_tokens = tokens + ends
    base_total = train_tokens + types + (ends > 0) + 1

    # Of all draws, this share are lines; the rest are words and ends of a group.
    as_word = (train_tokens + 1) / (train_tokens + 1 + in_lines)
    events = (group_tokens + sizes + 1) / as_word
    discount = np.clip(once / np.maximum(1, once + 2 * twice), 0.1, 0.9)
    new_word = (discount * group_types + 0.5) / events
    end_score = np.log10((np.array(sizes) + 0.5) / events)
    prior = np.log10((np.array(sizes) + 0.5) / (ends + 0.5 * groups))
    length = Vocabulary(vocabulary).length
    tables = fit_pieces(known, groups, length)

    def score_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in (s for batch in batches for s in slices(batch)):
            spelled = np.log(new_word) + Lattice(some, length).log_probability(tables)
            with np.errstate(divide="ignore"):
                whole = np.log(np.maximum(_matrix(some["trained"], groups) - discount, 0) / events)
            score = np.logaddexp(spelled, whole) / np.log(10)
            yield pa.RecordBatch.from_arrays([some["key"], some["n"], pa.array(score.tolist(), pa.list_(pa.float64()))], ["key", "n", "score"])

    scored = stored(words.mapInArrow(score_words, "key binary, n long, score array<double>"), "word-scores")
    frequent = scored.where(F.col("n") >= _least_frequent(known)).toArrow()
    table = spark.sparkContext.broadcast((frequent["key"].to_pylist(), frequent["n"].to_numpy(), _matrix(frequent["score"].combine_chunks(), groups)))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums over the frequent words of each text, its other words, and its lines."""
        keys, n, score = table.value
        place = dict(zip(keys, range(len(keys)))).get
        base = np.log10(n + 1.0)
        row = TaskContext.get().partitionId() << 40
        types = (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.float64()),
                 pa.list_(pa.binary()), pa.list_(pa.int64()), pa.list_(pa.binary()))
        for batch in batches:
            out = []
            for text, of_line in zip(batch["text"], batch["line"].to_pylist()):
                data = _lower(text)
                found = Counter(data.split())
                at = np.array([place(w, -1) for w in found], np.int64)
                times = np.array(list(found.values()), np.int64)
                common = at >= 0
                rest = [w for w, c in zip(found, common.tolist()) if not c]
                at, some = at[common], times[common]
                out.append((row, int(times.sum()), int(some.sum()), float(some @ base[at]), (some @ score[at]).tolist(), rest, times[~common].tolist(),
                            [] if of_line else [k for k, _ in _line_digests(data)]))
                row += 1
            columns = list(zip(*out)) or [()] * len(types)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], batch["line"], *(pa.array(c, t) for c, t in zip(columns, types))],
                ["doc_id", "held_out", "line", "row", "words", "common", "base", "score", "rest", "times", "lines"])

    # Lines that are pieces are scored like short documents, for the sum over both readings.
    everything = texts.select("doc_id", "text", "held_out", F.lit(None).cast("binary").alias("line")).union(
        lines.select(F.lit(None).cast("long"), F.col("text").cast("string"), F.lit(False), "key"))
    summed = stored(everything.mapInArrow(
        add_up, "doc_id long, held_out boolean, line binary, row long, words long, common long, base double, score array<double>, "
                "rest array<binary>, times array<bigint>, lines array<binary>"), "text-sums")
    times, every = F.col("times"), range(groups)
    rare = summed.select("row", F.inline(F.arrays_zip(F.col("rest").alias("key"), "times"))).join(scored, "key").groupBy("row").agg(
        F.sum(F.when(F.col("n") > 0, times).otherwise(0)).alias("rare"), F.sum(times * F.log10(F.col("n") + 1.0)).alias("rare_base"),
        *[F.sum(times * F.col("score")[g]).alias(f"rare_{g}") for g in every])
    some = lambda c: F.coalesce(F.col(c), F.lit(0))
    full = stored(summed.drop("rest", "times", "lines").join(rare, "row", "left").select(
        "row", "doc_id", "held_out", "line", "words", (F.col("common") + some("rare")).alias("known"),
        (F.col("base") + some("rare_base")).alias("base"), *[(F.col("score")[g] + some(f"rare_{g}")).alias(f"score_{g}") for g in every]), "text-scores")

    as_piece = F.log10(F.col("trained") / float(train_tokens + 1 + in_lines))
    gain = [(_log_sum(as_piece, F.col(f"score_{g}")) - F.col(f"score_{g}")).alias(f"gain_{g}") for g in every]
    gains = full.where("line is not null").join(lines.select("key", "trained"), F.col("line") == F.col("key")).select("line", *gain)
    gained = (summed.select("row", F.explode("lines").alias("line")).join(stored(gains, "line-gains"), "line")
              .groupBy("row").agg(*[F.sum(f"gain_{g}").alias(f"gain_{g}") for g in every]))

    n = F.col("words") + 1
    by_group = [F.col(f"score_{g}") + some(f"gain_{g}") + float(end_score[g] + prior[g]) for g in every]
    return full.where("line is null").join(gained, "row", "left").select(
        "doc_id", "held_out", n.alias("n_tokens"), (F.col("known") + int(ends > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + float(np.log10(ends + 1)) - n * float(np.log10(base_total))).alias("base_score"),
        _log_sum(*by_group).alias("score"))


def _log_sum(*logs: Column) -> Column:
    """Log10 of the sum of numbers given by their log10."""
    if len(logs) == 1:
        return logs[0]
    top = F.greatest(*logs)
    return top + F.log10(sum((F.pow(F.lit(10.0), x - top) for x in logs[1:]), F.pow(F.lit(10.0), logs[0] - top)))

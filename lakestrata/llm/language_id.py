"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads the bytes of one word at a time in both directions and gives every byte a
probability for each language; a document's probabilities are the means over its bytes. It is
trained here in numpy by backpropagation through time, on a bounded sample of words of labelled
documents. When documents are scored, a task reads each distinct word once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.batches import text_slices
from lakestrata.llm.expressions import word_array
from lakestrata.llm.word_arrays import Words, separator_table

UNKNOWN = "und"
SEPARATORS = separator_table(b" \t\n\x0b\x0c\r")
#: Longer words are read in pieces of this many bytes.
LONGEST_SEQUENCE = 24
SEQUENCES_AT_ONCE = 4096
CACHED_WORDS = 500_000


class ByteNetwork:
    """Probabilities of languages for every byte of equally long byte sequences."""

    def __init__(self, languages: int, units: int = 8, seed: int = 7):
        draw = np.random.default_rng(seed).normal
        self.units = units
        self.weights = {"out": draw(0, 0.1, (2 * units, languages)), "out_bias": np.zeros(languages)}
        for way in ("on", "back"):
            # reset and update gates and the new state, side by side
            self.weights[f"{way}_bytes"] = draw(0, 0.3, (256, 3 * units))
            self.weights[f"{way}_state"] = draw(0, units**-0.5, (units, 3 * units))
        self.weights = {name: value.astype(np.float32) for name, value in self.weights.items()}

    def _read(self, sequences: np.ndarray, way: str, trace: list | None = None) -> np.ndarray:
        """States after every byte, (length, sequences, units), read in one direction."""
        size, length = sequences.shape
        units = self.units
        given, recurrent = self.weights[f"{way}_bytes"], self.weights[f"{way}_state"]
        state = np.zeros((size, units), np.float32)
        states = np.empty((length, size, units), np.float32)
        for at in range(length) if way == "on" else reversed(range(length)):
            seen = given[sequences[:, at]]
            held = state @ recurrent
            gates = np.tanh(0.5 * (seen[:, : 2 * units] + held[:, : 2 * units]))
            gates = 0.5 * gates + 0.5
            reset, update = gates[:, :units], gates[:, units:]
            new = np.tanh(seen[:, 2 * units :] + reset * held[:, 2 * units :])
            if trace is not None:
                trace.append((at, state, reset, update, new, held[:, 2 * units :]))
            state = new + update * (state - new)
            states[at] = state
        return states

    def probabilities(self, sequences: np.ndarray, traces: dict[str, list] | None = None) -> np.ndarray:
        """An array (length, sequences, languages)."""
        both = [self._read(sequences, way, traces[way] if traces else None) for way in ("on", "back")]
        self.states = np.concatenate(both, axis=2)
        scores = self.states @ self.weights["out"] + self.weights["out_bias"]
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        return scores / scores.sum(axis=2, keepdims=True)

    def gradients(self, sequences: np.ndarray, labels: np.ndarray, importance: np.ndarray) -> dict[str, np.ndarray]:
        """Of the cross entropy of every byte with its word's label, weighted by word."""
        traces: dict[str, list] = {"on": [], "back": []}
        error = self.probabilities(sequences, traces)
        size, length = sequences.shape
        error[:, np.arange(size), labels] -= 1
        error *= (importance / (size * length))[None, :, None].astype(np.float32)
        units = self.units
        flat = error.reshape(-1, error.shape[2])
        found = {"out": self.states.reshape(-1, 2 * units).T @ flat, "out_bias": flat.sum(axis=0)}
        into_states = error @ self.weights["out"].T
        for side, way in enumerate(("on", "back")):
            recurrent = self.weights[f"{way}_state"]
            bytes_gradient, state_gradient = np.zeros_like(self.weights[f"{way}_bytes"]), np.zeros_like(recurrent)
            carried = np.zeros((size, units), np.float32)
            for at, state, reset, update, new, held in reversed(traces[way]):
                carried = carried + into_states[at, :, side * units : (side + 1) * units]
                to_new = carried * (1 - update) * (1 - new * new)
                to_update = carried * (state - new) * update * (1 - update)
                to_reset = to_new * held * reset * (1 - reset)
                seen = np.concatenate([to_reset, to_update, to_new], axis=1)
                through = np.concatenate([to_reset, to_update, to_new * reset], axis=1)
                np.add.at(bytes_gradient, sequences[:, at], seen)
                state_gradient += state.T @ through
                carried = carried * update + through @ recurrent.T
            found[f"{way}_bytes"], found[f"{way}_state"] = bytes_gradient, state_gradient
        return found

    def train(
        self, words: list[bytes], labels: np.ndarray, steps: int = 1500, batch: int = 256, rate: float = 0.01,
        seed: int = 7,
    ) -> None:
        """Adam over batches of equally long words; every language weighs the same in all."""
        rng = np.random.default_rng(seed)
        sizes = np.array([min(len(word), LONGEST_SEQUENCE) for word in words])
        weight = len(words) / np.maximum(1, np.bincount(labels)) / len(np.unique(labels))
        by_size = {
            size: (np.flatnonzero(sizes == size), np.frombuffer(
                b"".join(word[:size] for word, own in zip(words, sizes) if own == size), np.uint8
            ).reshape(-1, size))
            for size in np.unique(sizes).tolist()
        }
        order = rng.choice(sizes, steps)
        moments = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in self.weights.items()}
        for step, size in enumerate(order.tolist(), 1):
            places, sequences = by_size[size]
            chosen = rng.integers(0, len(places), batch)
            found = self.gradients(sequences[chosen], labels[places[chosen]], weight[labels[places[chosen]]])
            now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for name, gradient in found.items():
                mean, square = moments[name]
                mean += 0.1 * (gradient - mean)
                square += 0.01 * (gradient * gradient - square)
                corrected = np.sqrt(square / (1 - 0.99**step)) + 1e-8
                self.weights[name] -= now * (mean / (1 - 0.9**step)) / corrected


class TextReader:
    """Probabilities for whole texts; the words met so far are kept and not read again."""

    def __init__(self, network: ByteNetwork):
        self.network = network
        self.languages = len(network.weights["out_bias"])
        self.hashes = np.zeros(0, np.uint64)
        self.sums = np.zeros((0, self.languages), np.float32)

    def _read(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The probabilities of each sequence, summed over its bytes."""
        sums = np.zeros((len(starts), self.languages), np.float32)
        for length in np.unique(lengths).tolist():
            alike = np.flatnonzero(lengths == length)
            for at in range(0, len(alike), SEQUENCES_AT_ONCE):
                chosen = alike[at : at + SEQUENCES_AT_ONCE]
                sequences = data[starts[chosen][:, None] + np.arange(length)]
                sums[chosen] = self.network.probabilities(sequences).sum(axis=0)
        return sums

    def _word_sums(self, words: Words, places: np.ndarray) -> np.ndarray:
        """The same for short words, of which each distinct one is read once."""
        hashes, first, which = np.unique(words.hashes[places], return_index=True, return_inverse=True)
        known = np.isin(hashes, self.hashes, assume_unique=True)
        new = places[first[~known]]
        sums = self._read(words.data, words.starts[new], words.ends[new] - words.starts[new])
        if len(self.hashes) + len(new) > CACHED_WORDS:
            again = places[first[known]]
            new, known = np.concatenate([new, again]), np.zeros_like(known)
            sums = np.concatenate([sums, self._read(words.data, words.starts[again], words.ends[again] - words.starts[again])])
            self.hashes, self.sums = self.hashes[:0], self.sums[:0]
        self.hashes = np.concatenate([self.hashes, words.hashes[new]])
        order = np.argsort(self.hashes, kind="stable")
        self.hashes, self.sums = self.hashes[order], np.concatenate([self.sums, sums])[order]
        return self.sums[np.searchsorted(self.hashes, hashes)][which]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Means over the bytes of each text's words; zeros for a text without any."""
        words = Words(texts, SEPARATORS)
        sizes, owners = words.ends - words.starts, words.owners()
        short, long = np.flatnonzero(sizes <= LONGEST_SEQUENCE), np.flatnonzero(sizes > LONGEST_SEQUENCE)
        parts = -(-sizes[long] // LONGEST_SEQUENCE)
        steps = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts = np.repeat(words.starts[long], parts) + steps * LONGEST_SEQUENCE
        lengths = np.minimum(np.repeat(words.ends[long], parts) - starts, LONGEST_SEQUENCE)
        sums = np.concatenate([self._word_sums(words, short), self._read(words.data, starts, lengths)])
        held_by = np.concatenate([owners[short], np.repeat(owners[long], parts)])
        totals = np.stack([np.bincount(held_by, sums[:, i], len(texts)) for i in range(self.languages)], axis=1)
        read = np.bincount(held_by, np.concatenate([sizes[short], lengths]), len(texts))
        return totals / np.maximum(1, read)[:, None]


def learn_languages(
    labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "lang",
    training_documents: int = 4000, words_each: int = 20,
) -> tuple[list[str], ByteNetwork | None]:
    """The languages among the labels, and a network trained to tell them apart.

    About ``training_documents`` labelled documents are used and up to ``words_each`` words of
    each, both chosen by hash. Rows without an id or a label are left out, and equal rows count
    once. There is no network if the documents hold no labelled word.
    """
    usable = labelled.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(label_column).alias("label")
    ).where("id is not null and label is not null")
    parts = 1 << 30
    chosen = parts * training_documents // max(usable.count(), training_documents)
    sample = usable.where(F.pmod(F.xxhash64("id"), F.lit(parts)) < chosen).distinct()

    def some_words(words: Column) -> Column:
        drawn = F.transform(words, lambda word, at: F.struct(F.xxhash64(word, at).alias("order"), word.alias("word")))
        return F.transform(F.slice(F.array_sort(drawn), 1, words_each), lambda drawn: drawn["word"])

    drawn = sample.select("label", F.explode(some_words(word_array(F.col("text")))).alias("word"))
    words = sorted(drawn.select("label", F.substring("word", 1, LONGEST_SEQUENCE).alias("word")).collect())
    languages = sorted({row.label for row in words})
    if not languages:
        return [], None
    network = ByteNetwork(len(languages))
    number = {language: i for i, language in enumerate(languages)}
    network.train([row.word.encode() for row in words], np.array([number[row.label] for row in words]))
    return languages, network


def identify_languages(
    documents: DataFrame, languages: list[str], network: ByteNetwork | None, id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row ``(id, language, score)`` per document, from its text alone.

    ``score`` is the mean probability of the language over the bytes of the text. A null text,
    one without letters, and every text if there is no network get ``und`` and 0. Among equal
    probabilities the first language in alphabetical order wins. Repeated rows are repeated.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = TextReader(network)
        for part in text_slices(batches, 1):
            found = reader.probabilities(part.column(1))
            best = found.argmax(axis=1)
            names = pa.array(languages, pa.string()).take(pa.array(best))
            score = pa.array(np.minimum(found[np.arange(len(best)), best], 1.0), pa.float64())
            yield pa.RecordBatch.from_arrays([part.column(0), names, score], ["id", "language", "score"])

    # a text without letters needs no reading
    text = F.when(F.col(text_column).rlike("\\p{L}"), F.col(text_column))
    rows = documents.select(F.col(id_column).alias("id"), text.alias("text"))
    if network is None:
        return rows.select("id", F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(identify, f"id {kind}, language string, score double")
    known = F.col("score") > 0
    return found.select(
        "id", F.when(known, F.col("language")).otherwise(UNKNOWN).alias("language"), "score"
    )

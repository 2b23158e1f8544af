"""Toxicity by multiple-instance learning.

Labels say whether a document is toxic, not which sentence makes it so. Each sentence
gets a probability from its words, and a document is toxic if any sentence is:
``1 - product(1 - p)``, the noisy-or. The weights are fitted through that formula to the
document labels alone, after which the sentence probabilities point at the offending
sentences.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.rows import bounded_batches

#: Most labelled documents that a model is fitted on; they are collected.
TRAINING_DOCUMENTS = 5000
#: Words that a model knows at most.
VOCABULARY = 4000
#: First letters of a word that stand for its inflected forms.
STEM = 4
#: Bytes of text that are scored at a time.
SLICE_BYTES = 2 << 20
#: The same while fitting, where the driver's memory counts.
FIT_BYTES = 1 << 19
#: Scores from here on count as toxic.
THRESHOLD = 0.3


@dataclass
class Sentences:
    """Texts as word numbers; ``sentence`` and ``document`` give each word its sentence
    and each sentence its text."""

    words: pa.Array
    word: np.ndarray
    sentence: np.ndarray
    document: np.ndarray
    spelled: pa.Array
    position: np.ndarray


def sentences(texts: pa.Array) -> Sentences:
    """Cuts texts at spaces into words and after ``. ! ?`` and line ends into sentences.

    Words are lower-cased and keep letters and digits only. Every text has at least one
    sentence, which may be empty.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    for sign, by in (("\n", " \n "), ("\r", " "), ("\t", " ")):
        texts = pc.replace_substring(texts, sign, by)
    lists = pc.split_pattern(texts, " ")
    offsets = np.asarray(lists.offsets) - lists.offsets[0].as_py()
    coded = lists.flatten().dictionary_encode()
    word = np.asarray(coded.indices)
    ends = np.asarray(pc.match_substring_regex(coded.dictionary, r"[.!?\n]"))
    first = np.zeros(len(word), dtype=bool)
    first[1:] = ends[word[:-1]]
    first[offsets[:-1]] = True  # splitting leaves no text without a word
    begins = np.flatnonzero(first)
    return Sentences(
        pc.replace_substring_regex(pc.utf8_lower(coded.dictionary), r"[^\p{L}\p{N}]+", ""),
        word, np.cumsum(first, dtype=np.int32) - 1, np.searchsorted(offsets, begins, side="right") - 1, coded.dictionary, begins,
    )


def forms(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """What a word counts as: itself, and its stem written with a star."""
    stems = pc.utf8_slice_codeunits(words, 0, STEM)
    return words, pc.binary_join_element_wise(stems, pa.scalar("*", words.type), pa.scalar("", words.type))


@dataclass
class Model:
    """Weights of words and stems, and the bias of a sentence."""

    words: list[str]
    weights: np.ndarray
    bias: float

    def logits(self, cut: Sentences) -> np.ndarray:
        """One logit per sentence."""
        known = pa.array(self.words, cut.words.type)
        places = [pc.fill_null(pc.index_in(form, value_set=known), len(known)) for form in forms(cut.words)]
        of_word = np.append(self.weights, 0.0)[np.asarray(places)].sum(axis=0)
        return self.bias + np.bincount(cut.sentence, of_word[cut.word], minlength=len(cut.document))


def _chance(logits: np.ndarray) -> np.ndarray:
    """Sentence probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _doubt(logits: np.ndarray) -> np.ndarray:
    """-log(1 - p) of sentence probabilities p."""
    return np.logaddexp(0.0, logits)


def _known_forms(texts: pa.Array, toxic: np.ndarray, most: int) -> list[str]:
    """The forms worth a weight.

    Forms whose presence says most about the label (by the chi-squared statistic) are
    known; they must occur in three documents.
    """
    n, first = len(toxic), 0
    counts: list[list[tuple]] = [[], []]
    for part in _slices(texts, FIT_BYTES):
        cut = sentences(part)
        document = first + cut.document[cut.sentence]
        first += len(part)
        for form, counted in zip(forms(cut.words), counts, strict=True):
            coded = form.dictionary_encode()
            pairs = np.unique(np.asarray(coded.indices)[cut.word].astype(np.int64) * n + document)
            held = np.bincount(pairs // n, minlength=len(coded.dictionary))
            toxic_held = np.bincount(pairs // n, toxic[pairs % n], minlength=len(coded.dictionary))
            counted.append((coded.dictionary, held, toxic_held))
    found, *figures = zip(*counts[0], *counts[1], strict=True)  # no form is a word and a stem
    every = pa.concat_arrays(found).dictionary_encode()
    held, toxic_held = (np.bincount(np.asarray(every.indices), np.concatenate(figure)) for figure in figures)
    gain = (toxic_held - held * toxic.mean()) ** 2 / np.maximum(held * (1 - held / n), 1e-9)
    gain[(held < 3) | (held == n)] = 0
    best = np.argsort(-gain, kind="stable")[:most]
    return every.dictionary.take(pa.array(best[gain[best] > 0])).to_pylist()


@dataclass
class Slice:
    """The known words of some texts: ``pairs`` has the numbers of a word's two forms, ``word``
    and ``sentence`` give each occurrence its pair and its sentence in the slice."""

    pairs: np.ndarray
    word: np.ndarray
    sentence: np.ndarray
    sentences: slice


def _known_words(texts: pa.Array, known: list[str]) -> tuple[list[Slice], np.ndarray]:
    """The known words of all texts, slice by slice, and each sentence's text."""
    found, documents, first, sentence = [], [], 0, 0
    for part in _slices(texts, FIT_BYTES):
        cut = sentences(part)
        values = pa.array(known, cut.words.type)
        places = [np.asarray(pc.fill_null(pc.index_in(form, value_set=values), len(known))) for form in forms(cut.words)]
        held = np.minimum(*places)[cut.word] < len(known)
        kinds, word = np.unique(cut.word[held], return_inverse=True)
        found.append(Slice(
            np.stack(places)[:, kinds], word.astype(np.int32), cut.sentence[held], slice(sentence, sentence + len(cut.document))
        ))
        documents.append(first + cut.document)
        first, sentence = first + len(part), sentence + len(cut.document)
    return found, np.concatenate(documents)


def fit(
    texts: pa.Array, toxic: np.ndarray, weight: Sequence[float] = (1.0, 1.0), words: int = VOCABULARY, rounds: int = 200,
    penalty: float = 1e-5,
) -> Model:
    """Fits sentence weights to document labels (0 or 1) through the noisy-or.

    A document counts as much as ``weight`` says for its label.

    Equal texts count once, so a widely copied one doesn't decide what its words mean.
    With no labelled texts, or labels of one kind only, the model knows no words and gives
    every text the share of toxic labels (0 for none).
    """
    once = np.sort(np.unique([sha256(text.as_buffer() or b"").hexdigest() for text in texts], return_index=True)[1])
    texts, toxic = texts.take(pa.array(once)), np.asarray(toxic, dtype=float)[once]
    weights = np.asarray(weight, dtype=float)[toxic.astype(int)]
    weights /= max(weights.sum(), 1e-9)
    share = float((weights * toxic).sum())
    if not 0 < share < 1:
        return Model([], np.zeros(0), 40.0 if share else -40.0)
    known = _known_forms(texts, toxic, words)
    slices, starts = _known_words(texts, known)
    documents = len(starts)
    state = np.zeros(len(known) + 1)
    state[-1] = np.log(share / (1 - share)) - np.log(documents / len(toxic))
    speed, size = np.zeros_like(state), np.zeros_like(state)
    logits = np.empty(documents)
    for step in range(1, rounds + 1):
        of_form = np.append(state[:-1], 0.0)
        for part in slices:
            of_word = of_form[part.pairs].sum(axis=0)
            logits[part.sentences] = state[-1] + np.bincount(
                part.sentence, of_word[part.word], minlength=part.sentences.stop - part.sentences.start
            )
        doubt = np.maximum(np.bincount(starts, _doubt(logits), minlength=len(toxic)), 1e-9)
        pull = np.where(toxic > 0, -1 / np.expm1(np.minimum(doubt, 500)), 1.0)  # of the loss by the doubt
        slope = (pull * weights)[starts] * _chance(logits)
        down = np.zeros_like(state)
        for part in slices:
            of_word = np.bincount(part.word, slope[part.sentences][part.sentence], minlength=part.pairs.shape[1])
            for form in part.pairs:
                down += np.bincount(form, of_word, minlength=len(down))
        down[-1] = slope.sum()  # its place held the unknown forms
        down[:-1] += penalty * state[:-1]
        speed, size = 0.9 * speed + 0.1 * down, 0.99 * size + 0.01 * down**2
        state -= 0.1 * speed / (1 - 0.9**step) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
    return Model(known, state[:-1], float(state[-1]))


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", most: int = TRAINING_DOCUMENTS) -> Model:
    """A model fitted to at most ``most`` labelled documents, half of them of either label.

    They are chosen by a hash of the key; only the chosen keys are broadcast. Weights bring
    the labels back to their shares. Labels and keys that are null are left out.
    """
    bounded_batches(docs.sparkSession)
    known = (
        labels.where(F.col("toxic").isin(0, 1) & F.col(key).isNotNull()).groupBy(key).agg(F.max("toxic").alias("toxic"))
    )
    half = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64(key), key).limit(most // 2) for kind in (0, 1)]
    shares = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    texts = docs.select(key, F.col(text).alias("text"))
    rows = texts.join(F.broadcast(half[0].unionByName(half[1])), key).select("text", "toxic")
    rows = rows.limit(most).toArrow()
    texts, toxic = pa.concat_arrays([pa.array([], rows["text"].type), *rows["text"].chunks]), rows["toxic"].to_numpy()
    del rows
    taken = np.bincount(toxic, minlength=2)
    weight = np.array([shares.get(kind, 0) / max(1, taken[kind]) for kind in (0, 1)])
    return fit(texts, toxic, weight)


def _slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of about ``size`` bytes, so that memory doesn't grow with batches."""
    part = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0))) // size
    starts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist()]
    for a, b in zip(starts, [*starts[1:], len(texts)], strict=True):
        yield texts.slice(a, b - a)


def judge(model: Model, text: Column, threshold: float = THRESHOLD) -> Column:
    """``score``, the probability that a text is toxic, and ``offending``, its sentences that
    reach ``threshold`` by themselves, each with its own score."""
    sentence = pa.struct([("sentence", pa.string()), ("score", pa.float64())])
    kind = pa.struct([("score", pa.float64()), ("offending", pa.list_(sentence))])

    def judged(texts: pa.Array) -> Iterator[dict]:
        cut = sentences(texts)
        logits = model.logits(cut)
        scores = -np.expm1(-np.bincount(cut.document, _doubt(logits), minlength=len(texts)))
        chance, ends = _chance(logits), np.append(cut.position[1:], len(cut.word))
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        for i in np.flatnonzero(chance >= threshold):
            spelled = cut.spelled.take(pa.array(cut.word[cut.position[i] : ends[i]])).to_pylist()
            found[cut.document[i]].append({"sentence": " ".join(spelled).strip(), "score": float(chance[i])})
        return ({"score": float(s), "offending": o} for s, o in zip(scores, found, strict=True))

    @F.arrow_udf("struct<score:double,offending:array<struct<sentence:string,score:double>>>")
    def judge_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([row for part in _slices(texts) for row in judged(part)], kind)

    return judge_batches(text)


def score_documents(
    docs: DataFrame, labels: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text",
    threshold: float = THRESHOLD, most: int = TRAINING_DOCUMENTS,
) -> DataFrame:
    """Toxicity of every row of ``docs``, learnt from the labels of rows not ``held_out``.

    Returns ``key``, ``held_out`` (an expression of the key), ``score``, ``predicted`` (1
    from ``threshold`` on, else 0) and ``offending``, the sentences that reach the
    threshold by themselves. Only texts are scored: a null text counts as an empty one,
    rows without labels are scored like others and equal texts score alike.
    """
    model = train(docs.select(key, F.col(text).alias("text")), labels.where(~held_out), key, most=most)
    return docs.select(
        key, held_out.alias("held_out"), judge(model, F.col(text), threshold).alias("judged")
    ).select(
        key, "held_out", "judged.score", (F.col("judged.score") >= threshold).cast("int").alias("predicted"),
        "judged.offending",
    )

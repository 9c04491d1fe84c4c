"""Toxicity scores from two class-conditional Kneser-Ney models.

Expressions are word parts of five characters, word borders included, so
inflected and joined forms of an insult are recognised.  The toxic and the
ordinary model each have their own discounted counts; what the discount takes
away is dealt out by the number of different words that hold an expression,
counted over all documents, labelled or not.  Expressions that both classes
use alike have one shared likelihood, which the comparison cancels.  A text's
two log-likelihoods are normalised by its length, and their difference is
turned into a probability on labelled texts that the counts have not seen.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm.common import held_by_worker, read_table, whole_texts
from ratecraft.session import written

PART_LENGTH = 5
DISCOUNT = 0.75
LEAST_SURPRISE = 15.0  # log-likelihood-ratio statistic; chance alone exceeds it once in about 10,000 expressions
LEAST_RATIO = math.log(2)
FOLDS = 5  # one of them fits the probability, the others the counts


class ToxicityModel(NamedTuple):
    """Both log-likelihoods of the expressions that tell the classes apart, and the line from their difference to log-odds."""

    likelihoods: tuple[tuple[str, tuple[float, float]], ...]
    slope: float
    intercept: float


def _part_finder(parts: tuple[tuple[str, object], ...]) -> ahocorasick.Automaton | None:
    """Finds parts and gives what each stands for."""
    if not parts:
        return None
    finder = ahocorasick.Automaton()
    for part, meaning in parts:
        finder.add_word(part, meaning)
    finder.make_automaton()
    return finder


def spaced_words(text: str) -> tuple[str, int]:
    """Lower-cased words with one space before and after each, and their number."""
    words = text.lower().split()
    return f" {' '.join(words)} ", len(words)


def word_parts(text: str) -> set[str]:
    """Different expressions of a text."""
    words = {f" {word} " for word in text.lower().split()}
    return {word[at : at + PART_LENGTH] for word in words for at in range(len(word) - PART_LENGTH + 1)}


def log_likelihoods(model: ToxicityModel, texts: list[str]) -> Iterator[tuple[float, float]]:
    """Toxic and ordinary log-likelihood of each text, over the square root of its number of words.

    Expressions with one shared likelihood are left out of both.
    """
    finder = held_by_worker(_part_finder, model.likelihoods)
    for text in texts:
        spaced, count = spaced_words(text)
        toxic = ordinary = 0.0
        for _, (in_toxic, in_ordinary) in finder.iter(spaced) if finder else ():
            toxic += in_toxic
            ordinary += in_ordinary
        yield toxic / math.sqrt(count or 1), ordinary / math.sqrt(count or 1)


def text_evidence(model: ToxicityModel, texts: list[str]) -> list[float]:
    return [toxic - ordinary for toxic, ordinary in log_likelihoods(model, texts)]


def text_scores(model: ToxicityModel, texts: list[str]) -> list[float]:
    odds = (model.slope * evidence + model.intercept for evidence in text_evidence(model, texts))
    return [1 / (1 + math.exp(-max(min(value, 500.0), -500.0))) for value in odds]


def toxicity_column(model: ToxicityModel):
    """Column function: text to its probability of being toxic; a null text scores as an empty one."""

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(text_scores(model, whole_texts(texts)), pa.float64())

    return toxicity


def class_counts(labelled: DataFrame) -> DataFrame:
    """(part, toxic, ordinary): how many texts of each class of ``labelled`` (text, toxic) hold an expression."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[str, list[int]] = {}
            for text, toxic in zip(whole_texts(batch.column(0)), batch.column(1).to_pylist()):
                for part in word_parts(text):
                    counts.setdefault(part, [0, 0])[toxic] += 1
            ordinary, toxic = zip(*counts.values()) if counts else ((), ())
            columns = [pa.array(list(counts), pa.string()), pa.array(toxic, pa.int64()), pa.array(ordinary, pa.int64())]
            yield pa.record_batch(columns, ["part", "toxic", "ordinary"])

    counts = labelled.select("text", "toxic").mapInArrow(count, "part string, toxic long, ordinary long")
    return counts.groupBy("part").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def holding_words(corpus: DataFrame, parts: list[str]) -> DataFrame:
    """(part, words): how many different words of all texts of ``corpus`` hold each of ``parts``."""
    numbered = tuple((part, number) for number, part in enumerate(parts))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = held_by_worker(_part_finder, numbered)
        for batch in batches:
            found = set()
            for text in whole_texts(batch.column(0)) if finder else ():
                text, _ = spaced_words(text)
                for last, number in finder.iter(text):
                    inside = last + 2 - PART_LENGTH  # the part's first character may be the space before its word
                    found.add((number, text[text.rfind(" ", 0, inside) + 1 : text.find(" ", inside)]))
            if found:
                numbers, words = zip(*found)
                hashes = [xxhash.xxh64_intdigest(word) >> 1 for word in words]
                yield pa.record_batch({"part": [parts[number] for number in numbers], "word": hashes})

    held = corpus.select("text").mapInArrow(find, "part string, word long").distinct()
    return held.groupBy("part").agg(F.count("*").alias("words"))


def expression_likelihoods(labelled: DataFrame, corpus: DataFrame) -> DataFrame:
    """(part, in_toxic, in_ordinary): log-likelihoods of the expressions that the two classes use differently.

    Both classes share the backoff: its weight follows from the discount, and
    among these expressions it is dealt out by the number of different words
    of ``corpus`` (text) that hold each of them.
    """
    texts = labelled.agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary")).first()
    all_toxic, all_ordinary = max(texts.toxic or 0, 1), max(texts.ordinary or 0, 1)
    counts = written(class_counts(labelled), "class-counts")
    both = F.col("toxic") + F.col("ordinary")
    kinds, total = counts.agg(F.count("*"), F.sum(both)).first()
    weight = DISCOUNT * kinds / (total or 1)

    def surprise(count: str, expected: F.Column) -> F.Column:
        return F.when(F.col(count) > 0, 2 * F.col(count) * F.log(F.col(count) / expected)).otherwise(0.0)

    def likelihood(count: str, size: int, shared: F.Column) -> F.Column:
        return F.log(F.greatest(F.col(count) - DISCOUNT, F.lit(0.0)) / size + weight * shared)

    share = all_toxic / (all_toxic + all_ordinary)
    pooled = both / (all_toxic + all_ordinary)
    ratio = likelihood("toxic", all_toxic, pooled) - likelihood("ordinary", all_ordinary, pooled)
    telling = surprise("toxic", both * share) + surprise("ordinary", both * (1 - share)) > LEAST_SURPRISE
    telling = written(counts.filter(telling & (F.abs(ratio) > LEAST_RATIO)).withColumn("pooled", pooled), "telling-expressions")
    parts = sorted(row.part for row in telling.select("part").collect())
    telling = written(telling.join(holding_words(corpus, parts), "part"), "expression-words")
    mass, words = telling.agg(F.sum("pooled"), F.sum("words")).first()
    shared = F.col("words") * ((mass or 0.0) / (words or 1))
    return telling.select(
        "part",
        likelihood("toxic", all_toxic, shared).alias("in_toxic"),
        likelihood("ordinary", all_ordinary, shared).alias("in_ordinary"),
    )


def _logistic_line(evidence: np.ndarray, toxic: np.ndarray, pull: float = 0.01) -> tuple[float, float]:
    """Slope and intercept of a logistic regression, pulled slightly to zero so that it always ends."""
    if not len(evidence):
        return 0.0, 0.0
    scale = float(evidence.std()) or 1.0
    rows = np.stack([evidence / scale, np.ones(len(evidence))], axis=1)
    line = np.zeros(2)
    for _ in range(50):
        expected = 1 / (1 + np.exp(-np.clip(rows @ line, -30, 30)))
        curve = (rows * (expected * (1 - expected))[:, None]).T @ rows + pull * np.eye(2)
        line += np.clip(np.linalg.solve(curve, rows.T @ (toxic - expected) - pull * line), -5, 5)
    return float(line[0] / scale), float(line[1])


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_labelled: int = 50_000) -> ToxicityModel:
    """Fits a model on ``documents`` (doc_id, text) and ``labels`` (doc_id, toxic).

    At most ``max_labelled`` labelled rows are used, picked by a hash of their
    id, which bounds both what is sent to the tasks and the model.  The backoff
    counts come from all documents.  An id with both labels counts as toxic.
    Rows with a null id, text or label are left out.  Without labelled rows
    every text scores 0.5.
    """
    chosen = labels.select("doc_id", (F.col("toxic") > 0).cast("long").alias("toxic")).dropna()
    chosen = chosen.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    labelled = documents.select("doc_id", "text").dropna().join(F.broadcast(chosen), "doc_id")
    labelled = written(labelled, "labelled-texts")
    fold = F.pmod(F.xxhash64(F.lit("fold"), "doc_id"), F.lit(FOLDS))
    rows = expression_likelihoods(labelled.filter(fold > 0), documents).orderBy("part").collect()
    model = ToxicityModel(tuple((row.part, (row.in_toxic, row.in_ordinary)) for row in rows), 0.0, 0.0)

    @F.arrow_udf("double")
    def evidence(texts: pa.Array) -> pa.Array:
        return pa.array(text_evidence(model, whole_texts(texts)), pa.float64())

    seen = labelled.filter(fold == 0).select(evidence("text").alias("evidence"), "toxic").toPandas()
    seen = seen.sort_values(["evidence", "toxic"])  # the same sums in every run
    slope, intercept = _logistic_line(seen["evidence"].to_numpy(float), seen["toxic"].to_numpy(float))
    return model._replace(slope=slope, intercept=intercept)


def training_labels(labels: DataFrame) -> DataFrame:
    """Labels that may be learned from: all but the third of ids that is held out."""
    return labels.filter(~held_out())


def held_out() -> F.Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def drop_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """Rows of ``documents`` that score below ``threshold``; all columns are kept."""
    scored = documents.select("*", toxicity_column(model)("text").alias("__toxicity"))
    return scored.filter(F.col("__toxicity") < threshold).select(documents.columns)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents that are not held out."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_toxicity(documents, training_labels(read_table(spark, data_dir, "labels")))
    scored = documents.select("doc_id", held_out().alias("held_out"), toxicity_column(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))

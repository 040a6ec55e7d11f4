"""Language identification with a string kernel.

The blended-spectrum presence kernel of two texts is the share of byte n-grams (one to three
bytes, lower case) that both hold, scaled by how many each holds. Nyström landmarks turn it into
a feature vector, and kernel ridge regression fits one score per language against the rest. Texts
are scored in batches: presence matrix times landmark matrix times coefficients.

The model is fitted on the driver from a sample of at most ``sample`` labelled texts a language,
of which only the distinct n-grams are fetched. ``landmarks`` and ``grams`` bound the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import flat, pieces

LONGEST = 3
#: Where the codes of each n-gram length start in one shared range.
STARTS = (0, 1 << 24, (1 << 24) + (1 << 16))
CODES = STARTS[2] + (1 << 8)
UNKNOWN = "und"


def gram_codes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The row and code of every n-gram, one pair of arrays for each length."""
    data, offsets = flat(pc.utf8_lower(texts.cast(pa.large_string())))
    row = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
    code = np.zeros(len(data), np.int32)
    for n in range(1, LONGEST + 1):
        code = (code[:len(data) - n + 1] << 8) | data[n - 1:]
        whole = row[:len(code)] == row[n - 1:]
        yield row[:len(code)][whole], code[whole] + STARTS[LONGEST - n]


@dataclass
class Model:
    """Kernel features and one coefficient column per language."""

    languages: list[str]
    codes: np.ndarray
    landmarks: np.ndarray
    coefficients: np.ndarray

    def kernel(self, presence: np.ndarray) -> np.ndarray:
        """Kernel of presence rows with the landmarks."""
        held = np.sqrt(np.maximum(presence.sum(1), 1))[:, None] * np.sqrt(np.maximum(self.landmarks.sum(1), 1))
        return presence @ self.landmarks.T / held

    def scores(self, texts: pa.Array, place: np.ndarray) -> np.ndarray:
        """One row of language scores per text; ``place`` finds a code's column, or -1."""
        presence = np.zeros((len(texts), len(self.codes)), np.float32)
        for row, code in gram_codes(texts):
            at = place[code]
            held = at >= 0
            presence[row[held], at[held]] = 1
        return self.kernel(presence) @ self.coefficients


def fit(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", sample: int = 400,
        landmarks: int = 64, grams: int = 6000, ridge: float = 0.1) -> Model:
    """Fits on at most ``sample`` texts a language, drawn by a hash of their ids.

    ``landmarks`` a language and the ``grams`` n-grams that most landmarks hold make the kernel.
    """
    drawn = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(lang).alias("lang"), F.xxhash64(doc_id).alias("draw"), F.col(text).alias("text"))
    order = "row_number() over (partition by lang order by draw)"
    last = dict(drawn.select("lang", "draw").withColumn("n", F.expr(order)).where(F.col("n") <= sample)
                .groupBy("lang").agg(F.max("draw")).collect())
    if not last:
        return Model([], np.zeros(0, np.int64), np.zeros((0, 0), np.float32), np.zeros((0, 0), np.float32))

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                codes = np.unique(np.concatenate([code for _, code in gram_codes(batch["text"].slice(k, 1))]))
                yield pa.RecordBatch.from_arrays([batch["lang"].slice(k, 1), batch["draw"].slice(k, 1), pa.array([codes.tobytes()], pa.binary())], ["lang", "draw", "codes"])

    limit = F.coalesce(*[F.when(F.col("lang") == name, F.lit(draw)) for name, draw in last.items()])
    rows = (drawn.where(F.col("draw") <= limit).limit(2 * sample * len(last))
            .mapInArrow(held, "lang string, draw bigint, codes binary").collect())
    rows = sorted(rows, key=lambda r: (r["draw"], r["lang"], r["codes"]))
    languages = sorted(last)
    own = np.array([languages.index(r["lang"]) for r in rows])
    codes = [np.frombuffer(r["codes"], np.int32) for r in rows]
    chosen = np.concatenate([np.flatnonzero(own == k)[:landmarks] for k in range(len(languages))])
    kept, times = np.unique(np.concatenate([codes[k] for k in chosen]), return_counts=True)
    kept = np.sort(kept[np.argsort(-times, kind="stable")[:grams]])
    presence = np.array([np.isin(kept, x) for x in codes], np.float32).reshape(len(rows), -1)
    model = Model(languages, kept, presence[chosen], np.zeros((len(chosen), len(languages)), np.float32))
    features = model.kernel(presence).astype(float)
    values, vectors = np.linalg.eigh(features[chosen])
    steady = values > 1e-6 * max(values.max(), 1e-12)
    whitened = vectors[:, steady] / np.sqrt(values[steady])
    mapped = features @ whitened
    target = np.eye(len(languages))[own]
    solved = np.linalg.solve(mapped.T @ mapped + ridge * np.eye(mapped.shape[1]), mapped.T @ target)
    model.coefficients = (whitened @ solved).astype(np.float32)
    return model


def predict(docs: DataFrame, model: Model, text: str = "text") -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1) for each whole text.

    A text that is NULL or has no letter gives ``und`` and 0. With a model without languages, a text
    with letters gives ``und`` and no score, as nothing could be judged.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        place = np.full(CODES, -1, np.int16)
        place[known.codes] = np.arange(len(known.codes))
        for texts in batches:
            names, best = [], []
            for low, high in pieces(texts):
                for at in range(low, high, 1000):
                    scores = known.scores(texts.slice(at, min(1000, high - at)), place)
                    first = scores.argmax(1)
                    names += [known.languages[k] for k in first]
                    best.append(np.clip(scores.max(1), 0, 1))
            best = np.concatenate([np.zeros(0), *best]).astype(float)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(best)], ["lang", "score"])

    none = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    unjudged = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(None).cast("double").alias("score"))
    return F.when(F.col(text).rlike(r"\p{L}"), classify(F.col(text)) if model.languages else unjudged).otherwise(none)


def held_out(doc_id: str = "doc_id", parts: int = 4) -> Column:
    """True for the documents that are never learned from: a checksum of the id decides."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % parts == 2, F.lit(False))


def identify(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Adds ``predicted`` to all documents, learned from the labelled ones that aren't held out."""
    model = fit(docs.where(~held_out(doc_id)), doc_id, text, lang)
    return docs.withColumn("predicted", predict(docs, model, text))


def documents_language(spark, folder: str) -> DataFrame:
    """The predicted language of every row of ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    return identify(docs).select("doc_id", held_out().alias("held_out"), F.col("predicted.lang").alias("lang_pred"),
                                 F.col("predicted.score").alias("score"))

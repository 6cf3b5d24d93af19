"""Text quality by compression: good text shrinks more with a dictionary of good text than of bad text.

Two zstandard dictionaries are trained on labelled texts. A text is compressed with each, and the
difference of the two sizes over their sum becomes the chance of good quality by a logistic curve, which is
fitted on labelled texts that the dictionaries have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sondage.sources.tables import store

PIECE = 2000  # characters; a dictionary stops mattering further into a text


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad text, and the curve from size difference to score."""

    good: bytes
    bad: bytes
    slope: float
    intercept: float

    def differences(self, texts: list[str | None]) -> np.ndarray:
        """How much smaller each whole text gets with the good dictionary than with the bad one, from -1 to 1."""
        if not self.good:
            return np.zeros(len(texts))
        sides = [
            zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False, write_dict_id=False)
            for d in (self.good, self.bad)
        ]
        out = np.zeros(len(texts))
        for k, text in enumerate(texts):
            if text:
                pieces = [text[i : i + PIECE].encode() for i in range(0, len(text), PIECE)]
                good, bad = (sum(len(c.compress(p)) for p in pieces) for c in sides)
                out[k] = (bad - good) / (bad + good)
        return out

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.intercept + self.slope * self.differences(texts), -30, 30)))


def _curve(x: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic regression on one feature, lightly held towards zero."""
    scale = x.std() or 1.0
    design, w = np.stack([x / scale, np.ones(len(x))], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        slope = design.T @ (label - p) - 0.01 * w
        curvature = (design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        w = w + np.clip(np.linalg.solve(curvature, slope), -5, 5)
    return float(w[0] / scale), float(w[1])


def fit_quality(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality",
    most_pieces: int = 4000, most_texts: int = 2000, dictionary_bytes: int = 100_000,
) -> QualityModel:
    """Learn from the texts that ``labels`` marks 1 (good) or 0 (bad).

    The sample is bounded: at most ``most_pieces`` pieces of 2,000 characters of each label for the dictionaries, and for the
    curve at most ``most_texts`` other texts, both drawn by a hash of the text. Copies of a text with the same label count once, so that they
    don't fill the sample. It is drawn from digests; only the texts drawn are read. Rows without id, text or label are left out. If all labels
    are the same, every text gets that label for a score; without labels, or with too few texts for the curve, one half or the share of good ones.
    """
    text = F.col(text_column).cast("string")
    digests = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("digest"), F.length(text).alias("size")).where("size > 0")
    marks = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).where("label in (0, 1)")
    rows = digests.join(marks, "id").groupBy("digest", "label").agg(F.min(F.struct("id", "size")).alias("one")).select("digest", "label", "one.*")
    for_curve = F.col("digest") % 2 != 0
    places = F.when(for_curve, F.array(F.lit(-1))).otherwise(F.sequence(F.lit(0), F.expr(f"(size - 1) div {PIECE}").cast("int")))
    units = store(rows.select("id", "digest", "label", F.explode(places).alias("at")).withColumn("draw", F.xxhash64("digest", "at")), "labelled-pieces")
    groups = [(F.col("at") >= 0) & (F.col("label") == k) for k in (1, 0)] + [F.col("at") < 0]
    totals = units.agg(*[F.count_if(g) for g in groups]).first()
    drawn = []
    for group, total, most in zip(groups, totals, (most_pieces, most_pieces, most_texts)):
        # twice the rows wanted pass this test, so that few reach the driver, however many partitions there are
        likely = F.pmod("draw", F.lit(1 << 30)) < F.lit(min(1.0, 2 * most / max(total, 1)) * (1 << 30)) if total > 100 else F.lit(True)
        drawn += units.where(group & likely).orderBy("draw", "id", "label").limit(most).collect()
    wanted = docs.sparkSession.createDataFrame(drawn, units.schema)  # bounded by the parameters
    chosen = F.expr(f"if(at < 0, text, substring(text, at * {PIECE} + 1, {PIECE}))")
    texts = docs.select(F.col(id_column).alias("id"), text.alias("text")).join(F.broadcast(wanted), "id").where("xxhash64(text) = digest")
    found = sorted({(r.draw, r.label, r.at, r.piece) for r in texts.select("draw", "label", "at", chosen.alias("piece")).collect()})
    sides = [_dictionary([piece.encode() for _, own, at, piece in found if at >= 0 and own == label], dictionary_bytes) for label in (1, 0)]
    rest = [(piece, label) for _, label, at, piece in found if at < 0]
    if len({label for _, label in rest}) < 2 or not all(sides):
        known = [label for _, label, *_ in found]
        share = sum(known) / len(known) if known else 0.5
        return QualityModel(b"", b"", 0.0, float(np.log((share + 1e-13) / (1 - share + 1e-13))))
    model = QualityModel(*sides, 1.0, 0.0)
    return QualityModel(*sides, *_curve(model.differences([t for t, _ in rest]), np.array([label for _, label in rest])))


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the text itself where there is too little to train on."""
    try:
        return zstandard.train_dictionary(size, samples, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def score_quality(docs: DataFrame, model: QualityModel, text_column: str = "text") -> DataFrame:
    """``row`` (a struct of all columns of ``docs`` but the text) and ``score``, the chance of good quality.

    Null and empty texts get the score of a text on which both dictionaries agree. Every row is returned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # two dictionaries of a set size

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.scores(batch.column("text").to_pylist())
            yield pa.record_batch([batch.column("row"), pa.array(scores)], names=["row", "score"])

    rest = F.struct(*[F.col(c) for c in docs.columns if c != text_column])
    placed = docs.select(rest.alias("row"), F.col(text_column).cast("string").alias("text"))
    return placed.mapInArrow(score, type(placed.schema)([placed.schema["row"]]).add("score", "double"))

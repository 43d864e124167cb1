"""Toxicity scores from gradient-boosted trees over dense features, calibrated by isotonic regression."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, pmod, xxhash64

from cartrank.llm.corpus import unpack_row, pack_row
from cartrank.llm.toxicity_features import Lexicon
from cartrank.sources.scratch import materialise

CALIBRATION_PART = 4
FIT_PARTITIONS = 4
# Isotonic regression is a step function. Blend in the raw GBT probability at this weight to break ties within a step.
TIE_BREAK = 1e-3


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. Predicts the constant ``toxic_share`` unless it was trained on both classes."""

    toxic_share: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or overwrite ``score``, the probability that a row's full ``text`` is toxic.

        The score depends only on the text, so duplicate rows get the same score. Null texts are scored as empty.
        """
        if self.trees is None:
            return docs.withColumn("score", lit(self.toxic_share))
        features = self.lexicon.features("text", lit(None))
        scored = self.calibration.transform(
            _with_raw_score(
                self.trees, docs.select(pack_row(), features.alias("features"))
            )
        )
        score = (1 - TIE_BREAK) * col("calibrated") + TIE_BREAK * col("raw")
        return unpack_row(scored.withColumn("score", score), "score")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    lexicon_size: int = 50_000,
    trees: int = 20,
    max_depth: int = 3,
    seed: int = 42,
) -> ToxicityModel:
    """Fit a model on the texts in ``docs`` whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    At most ``max_examples`` labels are sampled by a hash of the id. This limit also allows them to be broadcast, which
    avoids shuffling the texts. An id with conflicting labels is treated as toxic. Null ids and labels are ignored.
    Duplicate texts count as one example. A quarter of the examples are held out from the trees for calibration.
    """
    valid_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("label"))
    )
    sample_key = pmod(xxhash64(lit(seed), "doc_id"), lit(valid_labels.count() + 1))
    sample = materialise(
        valid_labels.filter(sample_key < 2 * max_examples)
        .orderBy(sample_key, "doc_id")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", "text", xxhash64("text").alias("draw"))
    deduplicated = (
        texts.join(broadcast(sample), "doc_id")
        .groupBy("draw", "label")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    example_labels = materialise(
        deduplicated.orderBy("draw", "label").limit(max_examples)
    )
    toxic_share = example_labels.agg(avg("label")).first()[0] or 0.0
    if toxic_share in (0, 1):
        return ToxicityModel(toxic_share)

    examples = texts.join(broadcast(example_labels), ["doc_id", "draw"])
    lexicon = Lexicon.learn(examples, toxic_share, lexicon_size)
    features_df = materialise(
        examples.select(
            "draw", "label", lexicon.features("text", col("label")).alias("features")
        )
    )
    train_df, calibration_df = _split_for_calibration(
        features_df.coalesce(FIT_PARTITIONS)
    )
    gbt = GBTClassifier(
        maxIter=trees,
        maxDepth=max_depth,
        maxBins=128,
        stepSize=0.3,
        minInstancesPerNode=3,
        seed=seed,
    )
    gbt_model = gbt.fit(train_df.withColumn("features", array_to_vector("features")))
    isotonic = IsotonicRegression(featuresCol="raw", predictionCol="calibrated")
    return ToxicityModel(
        toxic_share,
        lexicon,
        gbt_model,
        isotonic.fit(_with_raw_score(gbt_model, calibration_df)),
    )


def _split_for_calibration(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split examples into training and calibration sets. If either would lack a class, use all examples for both."""
    is_calibration = pmod("draw", lit(CALIBRATION_PART)) == 0
    if examples.select(is_calibration, "label").distinct().count() < 4:
        return examples, examples
    return examples.filter(~is_calibration), examples.filter(is_calibration)


def _with_raw_score(trees: GBTClassificationModel, df: DataFrame) -> DataFrame:
    scored = trees.transform(df.withColumn("features", array_to_vector("features")))
    return scored.withColumn("raw", vector_to_array("probability")[1])

"""Learning on click behaviour: user segments by k-means, and next-day purchase propensity."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.functions.clicks import EVENT_TYPES

SHARE_COLUMNS = [f"s_{t}" for t in EVENT_TYPES]


def type_shares(clean: DataFrame) -> DataFrame:
    """Per user, the share of each event type among their clean clicks (five doubles summing to 1)."""
    counts = clean.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_n"), *[F.count(F.when(F.col("event_type") == t, 1)).alias(f"_c_{t}") for t in EVENT_TYPES]
    )
    return counts.select("user_id", *[(F.col(f"_c_{t}") / F.col("_n")).alias(f"s_{t}") for t in EVENT_TYPES])


def _sq_dist(center: list[float]):
    return reduce(lambda a, b: a + b, [(F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(SHARE_COLUMNS, center)])


def _assign(features: DataFrame, centers: list[list[float]]) -> DataFrame:
    """Nearest centre per user; equal distances go to the lowest segment number."""
    cands = [F.struct(_sq_dist(c).alias("d"), F.lit(i).alias("seg")) for i, c in enumerate(centers)]
    best = F.least(*cands) if len(cands) > 1 else cands[0]
    return features.withColumn("_best", best).select(
        "*", F.col("_best.seg").alias("segment"), F.col("_best.d").alias("_dist")
    ).drop("_best")


def kmeans_segments(features: DataFrame, k: int = 5, tolerance: float = 1e-7) -> DataFrame:
    """Lloyd iterations until no centroid moves by more than ``tolerance`` and no segment is empty.

    Only the k centroids (k x 5 numbers) travel to the driver per round; assignment and centroid
    means are distributed aggregations.  Initial centres are chosen farthest-first from the
    distinct feature vectors; an empty segment is re-seeded with the user farthest from its centre.
    """
    features = features.persist()
    try:
        distinct_n = features.select(*SHARE_COLUMNS).distinct().limit(k).count()
        k = max(1, min(k, distinct_n))
        first = features.orderBy(F.desc("s_page_view"), *SHARE_COLUMNS, "user_id").select(*SHARE_COLUMNS).first()
        centers = [list(first)]
        while len(centers) < k:
            d = _assign(features, centers)
            far = d.orderBy(F.desc("_dist"), "user_id").select(*SHARE_COLUMNS).first()
            centers.append(list(far))
        while True:
            assigned = _assign(features, centers)
            stats = assigned.groupBy("segment").agg(*[F.avg(c).alias(c) for c in SHARE_COLUMNS]).collect()
            means = {r["segment"]: [r[c] for c in SHARE_COLUMNS] for r in stats}
            if len(means) < k:
                missing = [i for i in range(k) if i not in means]
                far = assigned.orderBy(F.desc("_dist"), "user_id").select(*SHARE_COLUMNS).limit(len(missing)).collect()
                for i, row in zip(missing, far):
                    means[i] = list(row)
                centers = [means[i] for i in range(k)]
                continue
            new_centers = [means[i] for i in range(k)]
            moved = max(abs(a - b) for ca, cb in zip(new_centers, centers) for a, b in zip(ca, cb))
            centers = new_centers
            if moved <= tolerance:
                break
        result = _assign(features, centers).select(
            "user_id", F.col("segment").cast("int").alias("segment"), *SHARE_COLUMNS
        )
        return result
    finally:
        features.unpersist()


def daily_user_features(clean: DataFrame) -> DataFrame:
    """Per (user, day): click counts by type, clicks, distinct pages, and whether a purchase follows."""
    per_day = clean.groupBy("user_id", "event_date").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.countDistinct("page_url").alias("pages"),
        *[F.count(F.when(F.col("event_type") == t, 1)).alias(f"n_{t}") for t in EVENT_TYPES],
    )
    bought = (
        clean.where(F.col("event_type") == "purchase")
        .select("user_id", F.date_sub("event_date", 1).alias("event_date"))
        .distinct()
        .withColumn("label", F.lit(1.0))
    )
    return per_day.join(bought, ["user_id", "event_date"], "left").fillna(0.0, subset=["label"])


FEATURES = ["clicks", "pages", *[f"n_{t}" for t in EVENT_TYPES]]


def purchase_model(train: DataFrame):
    """Logistic regression on log-scaled daily counts (trained with MLlib, distributed)."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    scaled = train.select("*", *[F.log1p(F.col(c).cast("double")).alias(f"l_{c}") for c in FEATURES])
    assembler = VectorAssembler(inputCols=[f"l_{c}" for c in FEATURES], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[assembler, lr]).fit(scaled)


def score(model, rows: DataFrame) -> DataFrame:
    from pyspark.ml.functions import vector_to_array

    scaled = rows.select("*", *[F.log1p(F.col(c).cast("double")).alias(f"l_{c}") for c in FEATURES])
    return model.transform(scaled).withColumn("p_purchase", vector_to_array("probability")[1])

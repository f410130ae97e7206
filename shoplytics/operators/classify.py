"""Buyer gender inference from purchases: a multinomial naive Bayes model in Spark.

Each buyer is a bag of purchase features (brand, product family, category ids at three
levels), weighted by the number of sale rows. Buyers whose stored gender is ``M`` or
``F`` train the model; buyers with a null or other code (such as ``U``) are scored.
Training is two aggregations (counts per feature and gender, pivoted to one row per
feature); scoring joins each buyer's features with the per-feature log-likelihoods and
sums per buyer. No buyer's rows ever need to sit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GENDERS = ("M", "F")


def purchase_features(sales: DataFrame) -> DataFrame:
    """``(user_id, feature, weight)``: how many sale rows of a buyer carry each feature."""
    feats = F.array(
        F.concat(F.lit("tm:"), F.col("sku_tm_id")),
        F.concat(F.lit("spu:"), F.col("spu_id")),
        F.concat(F.lit("c1:"), F.col("sku_category1_id")),
        F.concat(F.lit("c2:"), F.col("sku_category2_id")),
        F.concat(F.lit("c3:"), F.col("sku_category3_id")),
    )
    exploded = sales.select("user_id", F.explode(feats).alias("feature")).where(F.col("feature").isNotNull())
    return exploded.groupBy("user_id", "feature").agg(F.count(F.lit(1)).alias("weight"))


def buyer_labels(sales: DataFrame) -> DataFrame:
    """``(user_id, label, stored_gender)``: the buyer's stored gender when it is ``M`` or
    ``F`` (else null) and the stored code itself, from one aggregation per buyer."""
    known = F.when(F.col("user_gender").isin(*GENDERS), F.col("user_gender"))
    return sales.groupBy("user_id").agg(F.max(known).alias("label"), F.max("user_gender").alias("stored_gender"))


def train(features: DataFrame, labels: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Per-feature log-likelihoods ``(feature, ll_M, ll_F)`` plus priors ``(prior_M, prior_F)``.

    Laplace smoothing with ``smoothing`` pseudo-counts per feature. The model-wide totals
    (words per gender, vocabulary size, buyers per gender) are one single-row aggregate,
    attached to every feature row by a broadcast join of that one row.
    """
    known = labels.where(F.col("label").isNotNull())
    labelled = features.join(known, "user_id")
    counts = labelled.groupBy("feature").pivot("label", list(GENDERS)).agg(F.sum("weight")).na.fill(0)
    totals = counts.agg(*[F.sum(g).alias(f"n_{g}") for g in GENDERS], F.count(F.lit(1)).alias("vocab"))
    buyers = known.agg(*[F.count_if(F.col("label") == F.lit(g)).alias(f"u_{g}") for g in GENDERS], F.count(F.lit(1)).alias("u"))
    # Both sides are single rows; the constant key makes the attachment an equi-join.
    one = F.lit(1).alias("_one")
    model_totals = totals.select("*", one).join(buyers.select("*", one), "_one")
    cols: list[Column] = [F.col("feature")]
    for g in GENDERS:
        denominator = F.col(f"n_{g}") + F.lit(smoothing) * F.col("vocab")
        cols.append(F.log((F.col(g) + F.lit(smoothing)) / denominator).alias(f"ll_{g}"))
        cols.append(F.log((F.col(f"u_{g}") + F.lit(1.0)) / (F.col("u") + F.lit(2.0))).alias(f"prior_{g}"))
    return counts.select("*", one).join(F.broadcast(model_totals), "_one").select(*cols)


def score(features: DataFrame, model: DataFrame) -> DataFrame:
    """``(user_id, predicted_gender, p_male)`` for every buyer in ``features``.

    Features that no labelled buyer has say nothing; a buyer with no others gets the priors.
    """
    one = F.lit(1).alias("_one")
    priors = model.agg(*[F.max(f"prior_{g}").alias(f"prior_{g}") for g in GENDERS]).select("*", one)
    known = model.select("feature", *[f"ll_{g}" for g in GENDERS])
    evidence = features.join(known, "feature", "left").groupBy("user_id").agg(
        *[F.coalesce(F.sum(F.col("weight") * F.col(f"ll_{g}")), F.lit(0.0)).alias(f"e_{g}") for g in GENDERS]
    )
    sums = evidence.select("*", one).join(F.broadcast(priors), "_one").select(
        "user_id", *[(F.col(f"prior_{g}") + F.col(f"e_{g}")).alias(f"s_{g}") for g in GENDERS]
    )
    p_male = F.lit(1.0) / (F.lit(1.0) + F.exp(F.col("s_F") - F.col("s_M")))
    return sums.select(
        "user_id",
        F.when(F.col("s_M") >= F.col("s_F"), F.lit("M")).otherwise(F.lit("F")).alias("predicted_gender"),
        p_male.alias("p_male"),
    )


def predict_gender(sales: DataFrame) -> DataFrame:
    """``(user_id, stored_gender, predicted_gender, p_male)`` for buyers without M/F."""
    features = purchase_features(sales)
    labels = buyer_labels(sales)
    model = train(features, labels.select("user_id", "label"))
    unknown = labels.where(F.col("label").isNull()).select("user_id", "stored_gender")
    scored = score(features.join(unknown.select("user_id"), "user_id"), model)
    return scored.join(unknown, "user_id").select("user_id", "stored_gender", "predicted_gender", "p_male")


def holdout_accuracy(sales: DataFrame, buckets: int = 5) -> DataFrame:
    """Accuracy on buyers held out from training, one fold of ``buckets`` by user hash.

    Returns one row ``(tested, correct, accuracy, majority_accuracy)``; the last is the
    accuracy of always predicting the more frequent training gender.
    """
    features = purchase_features(sales)
    labels = buyer_labels(sales).where(F.col("label").isNotNull()).select("user_id", "label")
    fold = F.pmod(F.xxhash64("user_id"), F.lit(buckets))
    train_labels = labels.where(fold != 0)
    test_labels = labels.where(fold == 0)
    model = train(features, train_labels)
    predicted = score(features.join(test_labels.select("user_id"), "user_id"), model)
    majority = train_labels.groupBy("label").count().orderBy(F.desc("count"), "label").limit(1).select("label").scalar()
    checked = predicted.join(test_labels, "user_id")
    return checked.agg(
        F.count(F.lit(1)).alias("tested"),
        F.count_if(F.col("predicted_gender") == F.col("label")).alias("correct"),
        (F.count_if(F.col("predicted_gender") == F.col("label")) / F.count(F.lit(1))).alias("accuracy"),
        (F.count_if(F.col("label") == majority) / F.count(F.lit(1))).alias("majority_accuracy"),
    )

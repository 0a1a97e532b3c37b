"""Count learner: categorical naive Bayes over sparse (index, value) entries.

Fitting is two aggregates over the labelled rows: ``n_c`` (rows per class) and
``m(c, i, v)`` (rows of class ``c`` holding entry ``(i, v)``). ``K_i`` is the number of
distinct non-zero values at index ``i`` over a named set of rows. A row is scored for
each class as

    ln(n_c / N) + sum over its entries of ln((m(c, i, v) + 1) / (n_c + K_i))

Every term is stored as a fixed-point integer (``SCALE`` units per nat), so a row's
score is an integer sum that does not depend on row order or partitioning; equal
scores are exact ties, broken by the lowest label index of the dictionary.

Scoring is "wide": the classes of a model occupy slots ``0..S-1`` (slot = label
index), and every (index, value) has one weight row holding all slots. Tasks get these
rows as arrays and sum the slots of each row where it lies, so scoring neither shuffles
nor takes a row apart. Weights beyond ``LOOKUP_ROWS`` stay a table: entries are then
joined with it and summed by row id.

Everything runs for many independent models at once: ``keys`` names the columns that
identify one model (a dataset, a dataset and view pair, a dataset and threshold).
Counts are additive, so a model grows by adding the counts of new rows instead of
re-reading the whole labelled set each round.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pseudolabel import session
from pseudolabel.functions import vectors as V
from pseudolabel.functions.joins import BROADCAST_ROWS, bounded, lookup_join
from pseudolabel.operators.entry_weights import EntryWeights, summed_weights, top_classes

# Fixed-point units per nat. |ln| of a count ratio stays below ~30 for any realistic
# row count, so a row may hold about 3e5 entries before a 64-bit sum could overflow
# (ANSI mode raises rather than wrapping).
SCALE = 1_000_000_000_000

# Most counted values whose weights tasks hold as arrays (16 bytes and 8 a class each).
LOOKUP_ROWS = 4_000_000

VECTOR = ("feat_idx", "feat_val")


def fixed(x: Column) -> Column:
    """``round(x * SCALE)`` as a 64-bit integer."""
    return F.round(x * F.lit(float(SCALE))).cast("bigint")


@dataclass
class CountModel:
    """Fitted counts: ``classes(keys, label, n)`` and ``values(keys, label, feat_index, value, m)``.

    ``value_rows`` is the measured row count of ``values`` once the model is
    materialised; it decides how scoring looks the weights up. A model that is small by
    the learner's bound is one table ``counted`` instead, as from ``CountLearner.counted``.
    """

    keys: list[str]
    classes: DataFrame | None
    values: DataFrame | None
    value_rows: int | None = None
    counted: pa.Table | None = None

    def add(self, other: "CountModel") -> "CountModel":
        """Counts of both models summed (the model of the union of their rows)."""
        k = self.keys
        classes = (
            self.classes.unionByName(other.classes).groupBy(*k, "label").agg(F.sum("n").alias("n"))
        )
        values = (
            self.values.unionByName(other.values)
            .groupBy(*k, "label", "feat_index", "value")
            .agg(F.sum("m").alias("m"))
        )
        return CountModel(k, classes, values)

    def materialise(self) -> "CountModel":
        """Write ``values`` and measure it; the few class counts become part of the plans that use them.

        A grown model is the previous model's counts plus the new rows' counts; cutting
        the lineage here keeps every round's plan one aggregate deep, however many
        rounds ran, and a lost executor is recovered by re-reading the files.
        """
        found = [tuple(row) for row in self.classes.collect()]
        classes = session.small_table(self.classes.sparkSession, found, self.classes.schema)
        values = session.cut(self.values)
        return CountModel(self.keys, classes, values, values.count())


def fit_counts(labelled: DataFrame, keys: list[str]) -> CountModel:
    """Counts over rows ``(keys..., label, feat_idx, feat_val)``; a bag, repeats count."""
    classes = labelled.groupBy(*keys, "label").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    ent = V.explode_entries(labelled, keys + ["label"])
    values = ent.groupBy(*keys, "label", "feat_index", "value").agg(
        F.count(F.lit(1)).cast("bigint").alias("m")
    )
    return CountModel(keys, classes, values)


def held_values(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct ``(keys..., feat_index, value)`` of the entries of ``rows``."""
    return V.explode_entries(rows, keys).select(*keys, "feat_index", "value").distinct()


def values_per_feature(values: DataFrame, keys: list[str]) -> DataFrame:
    """``K_i``: rows per ``(keys..., feat_index)`` of a table as from ``held_values``."""
    return values.groupBy(*keys, "feat_index").agg(F.count(F.lit(1)).cast("bigint").alias("k"))


def value_cardinality(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``K_i``: distinct non-zero values per ``(keys..., feat_index)`` over ``rows``."""
    return values_per_feature(held_values(rows, keys), keys)


def class_priors(model: CountModel, dictionary: DataFrame) -> DataFrame:
    """``(keys..., label, label_index, n, prior)`` for every dictionary class with ``n > 0``.

    Only classes of the dictionary are scored, so a label value outside it (as written
    in index label space) never becomes a prediction.
    """
    k = model.keys
    known = model.classes.join(dictionary.select(*k, "label", "label_index"), k + ["label"])
    totals = model.classes.groupBy(*k).agg(F.sum("n").alias("_total"))
    return known.filter(F.col("n") > 0).join(totals, k).select(
        *k,
        "label",
        "label_index",
        "n",
        fixed(F.log(F.col("n") / F.col("_total"))).alias("prior"),
    )


def class_slots(priors: DataFrame, keys: list[str], slots: int) -> DataFrame:
    """One row per model: ``label_j``, ``n_j``, ``prior_j`` for slot ``j`` (NULL if absent)."""
    aggs = []
    for j in range(slots):
        hit = F.col("label_index") == j
        aggs += [
            F.max(F.when(hit, F.col("label"))).alias(f"label_{j}"),
            F.max(F.when(hit, F.col("n"))).alias(f"n_{j}"),
            F.max(F.when(hit, F.col("prior"))).alias(f"prior_{j}"),
        ]
    return priors.groupBy(*keys).agg(*aggs)


def slot_weights(model: CountModel, priors: DataFrame, cardinality: DataFrame, slots: int) -> DataFrame:
    """``(keys..., feat_index, value, w_0..w_{S-1})``: per-class weight of an entry seen in training."""
    k = model.keys
    w = (
        model.values.join(F.broadcast(priors.select(*k, "label", "label_index", "n")), k + ["label"])
        .join(cardinality, k + ["feat_index"], "left")
        .withColumn(
            "_w",
            fixed(
                F.log(
                    (F.col("m") + F.lit(1)).cast("double")
                    / (F.col("n") + F.coalesce(F.col("k"), F.lit(1))).cast("double")
                )
            ),
        )
    )
    return w.groupBy(*k, "feat_index", "value").agg(
        *[F.max(F.when(F.col("label_index") == j, F.col("_w"))).alias(f"w_{j}") for j in range(slots)]
    )


def score_slots(
    model: CountModel, cardinality: DataFrame, dictionary: DataFrame, rows: DataFrame, slots: int, cardinality_rows: int | None = None
) -> DataFrame:
    """``(keys..., sample_id, s_0..s_{S-1}, label_0..label_{S-1})`` fixed-point scores.

    ``rows`` are ``(keys..., sample_id, feat_idx, feat_val)``. Class slots and ``K_i``
    are broadcast (their size is bounded by the dictionary and the feature count), the
    entry weights come from a size-checked lookup join, and the only aggregate groups
    by row id.
    """
    k = model.keys
    priors = class_priors(model, dictionary)
    # one row per model, from the size-checked dictionary
    cls = F.broadcast(class_slots(priors, k, slots))
    weights = slot_weights(model, priors, cardinality, slots)
    ent = V.explode_entries(rows, k + ["sample_id"], outer=True)
    joined = lookup_join(ent.join(cls, k), cardinality, k + ["feat_index"], "left", salt_source=F.col("sample_id"), known_rows=cardinality_rows)
    joined = lookup_join(
        joined,
        weights,
        k + ["feat_index", "value"],
        "left",
        salt_source=F.col("sample_id"),
        known_rows=model.value_rows,
    )
    kk = F.coalesce(F.col("k"), F.lit(1))
    aggs = []
    for j in range(slots):
        unseen = fixed(-F.log((F.col(f"n_{j}") + kk).cast("double")))
        term = F.when(F.col("feat_index").isNull(), F.lit(0).cast("bigint")).otherwise(
            F.coalesce(F.col(f"w_{j}"), unseen)
        )
        aggs += [
            (F.max(F.col(f"prior_{j}")) + F.coalesce(F.sum(term), F.lit(0))).alias(f"s_{j}"),
            F.max(F.col(f"label_{j}")).alias(f"label_{j}"),
        ]
    return joined.groupBy(*k, "sample_id").agg(*aggs)


def top_class(slots: int) -> dict[str, Column]:
    """Prediction and confidence from the columns ``s_j`` and ``label_j``.

    ``pred_label`` has the best score, ties going to the lowest slot (label index);
    ``confidence = 1 / sum_c exp(score_c - best)``.
    """
    scores = [F.col(f"s_{j}") for j in range(slots)]
    best = F.greatest(*scores) if slots > 1 else scores[0]
    label, index, total = F.lit(None).cast("double"), F.lit(None).cast("int"), F.lit(0.0)
    for j in reversed(range(slots)):
        hit = scores[j] == best
        label, index = F.when(hit, F.col(f"label_{j}")).otherwise(label), F.when(hit, F.lit(j)).otherwise(index)
    for score in scores:
        total = total + F.coalesce(F.exp((score - best).cast("double") / F.lit(float(SCALE))), F.lit(0.0))
    return {"pred_label": label, "pred_index": index, "confidence": F.when(best.isNotNull(), F.lit(1.0) / total)}


def long_scores(scores: DataFrame, keys: list[str], slots: int) -> DataFrame:
    """Per-class scores ``(keys..., sample_id, label, score)`` as natural-log doubles."""
    pairs = F.array(
        *[F.struct(F.col(f"label_{j}").alias("label"), F.col(f"s_{j}").alias("s")) for j in range(slots)]
    )
    return (
        scores.select(*keys, "sample_id", F.explode(pairs).alias("_p"))
        .filter(F.col("_p.label").isNotNull())
        .select(
            *keys,
            "sample_id",
            F.col("_p.label").alias("label"),
            (F.col("_p.s") / F.lit(float(SCALE))).alias("score"),
        )
    )


class CountLearner:
    """The count learner behind the common learner interface of the labelling loops.

    ``cardinality`` (``K_i``) and ``dictionary`` are fixed for the whole run; the
    model grows by the counts of each round's new rows.
    """

    incremental = True

    def __init__(self, keys: list[str], cardinality: DataFrame, dictionary: DataFrame):
        self.keys = keys
        # both are fixed for the run: check their size once
        held = cardinality.groupBy(*keys).agg(F.count(F.lit(1)).alias("features"), F.sum("k").alias("entries")).collect()
        self.cardinality_rows = sum(row["features"] for row in held)
        self.cardinality = F.broadcast(cardinality) if self.cardinality_rows <= BROADCAST_ROWS else cardinality
        self.dictionary = bounded(dictionary)
        # one row per class: models get numbers, and labels their slots
        self.slot = {tuple(row[k] for k in keys) + (row["label"],): row["label_index"] for row in dictionary.collect()}
        self.slots = max(self.slot.values(), default=0) + 1
        self.number = {key: number for number, key in enumerate(dict.fromkeys(known[:-1] for known in self.slot))}
        self.key_fields = [dictionary.schema[k] for k in keys]
        self.labels = {key: [None] * self.slots for key in self.number}
        for (*key, label), slot in self.slot.items():
            self.labels[tuple(key)][slot] = label
        # no model counts more than every entry with every class
        entries = {tuple(row[k] for k in keys): row["entries"] for row in held}
        self.most_counts = sum(entries.get(known[:-1], 0) for known in self.slot)

    def _numbered(self, spark: SparkSession, more: dict[tuple, list], fields: list[T.StructField]) -> DataFrame:
        """A broadcast table of the models in ``more``: keys, number and further columns."""
        schema = T.StructType([*self.key_fields, T.StructField("_model", T.IntegerType()), *fields])
        return F.broadcast(session.small_table(spark, [(*key, self.number[key], *found) for key, found in more.items()], schema))

    @cached_property
    def numbers(self) -> DataFrame:
        """The number ``_model`` of each model by its keys."""
        return self._numbered(self.cardinality.sparkSession, dict.fromkeys(self.number, ()), [])

    @cached_property
    def _features(self) -> pa.Table:
        """``K_i`` by model number, read once for all models."""
        return self.cardinality.join(self.numbers, self.keys).select("_model", "feat_index", "k").toArrow()

    def _small(self) -> bool:
        return max(self.most_counts, self.cardinality_rows) <= LOOKUP_ROWS

    @cached_property
    def _labelled_models(self) -> DataFrame:
        return self._numbered(self.cardinality.sparkSession, {key: [labels] for key, labels in self.labels.items()}, [T.StructField("_labels", T.ArrayType(T.DoubleType()))])

    def counted(self, labelled: DataFrame) -> pa.Table:
        """``(_model, slot, feat_index, value, m)``: rows of a class that hold an entry.

        Feature -1 counts all rows of the class; slot -1 is for labels outside the dictionary.
        """
        slot = (F.array_position("_labels", F.col("label")) - 1).cast("int")
        places = F.concat(F.array(F.lit(-1)), F.coalesce("feat_idx", F.array().cast("array<int>")))
        rows = labelled.join(self._labelled_models, self.keys)
        rows = rows.select("_model", F.coalesce(slot, F.lit(-1)).alias("slot"), "feat_val", F.posexplode(places).alias("_place", "feat_index"))
        rows = rows.select("_model", "slot", "feat_index", F.get("feat_val", F.col("_place") - 1).alias("value"))
        return rows.groupBy("_model", "slot", "feat_index", "value").agg(F.count(F.lit(1)).alias("m")).toArrow()

    def fit(self, labelled: DataFrame) -> CountModel:
        if self._small():
            return CountModel(self.keys, None, None, counted=self.counted(labelled))
        return fit_counts(labelled, self.keys).materialise()

    def grow(self, model: CountModel, added: DataFrame) -> CountModel:
        if model.counted is None:
            return model.add(fit_counts(added, self.keys)).materialise()
        both = pa.concat_tables([model.counted, self.counted(added)])
        summed = both.group_by(["_model", "slot", "feat_index", "value"]).aggregate([("m", "sum")])
        return CountModel(self.keys, None, None, counted=summed.rename_columns({"m_sum": "m"}).select(both.column_names).cast(both.schema))

    def _as_tables(self, spark: SparkSession, model: CountModel) -> CountModel:
        """A small model as tables that joins can use."""
        if model.counted is None:
            return model
        rows = spark.createDataFrame(model.counted).join(self._labelled_models, "_model")
        rows = rows.withColumn("label", F.when(F.col("slot") >= 0, F.get("_labels", F.col("slot"))))
        classes = rows.where("feat_index = -1").select(*self.keys, "label", F.col("m").alias("n"))
        values = rows.where("feat_index >= 0").select(*self.keys, "label", "feat_index", "value", "m")
        return CountModel(self.keys, classes, values, model.counted.num_rows)

    def _weighed(self, model: CountModel) -> tuple[np.ndarray, np.ndarray, EntryWeights]:
        """A small model's rows by model and slot, all its rows by model, and the weights of its entries."""
        counts, total = np.zeros((len(self.number), self.slots)), np.zeros(len(self.number))
        for row in model.counted.filter(pc.field("feat_index") == -1).to_pylist():  # one row per class
            total[row["_model"]] += row["m"]
            if row["slot"] >= 0:
                counts[row["_model"], row["slot"]] = row["m"]
        values = model.counted.filter((pc.field("feat_index") >= 0) & (pc.field("slot") >= 0))
        return counts, total, EntryWeights(values, self._features, counts, SCALE)

    def top_class(self, model: CountModel) -> Callable[..., Column] | None:
        """A column function of (``_model``, indices, values) for a small model: label, label index and confidence."""
        if model.counted is None or not self._small() or not self.number:
            return None
        counts, total, entries = self._weighed(model)
        share = np.ma.array(np.divide(counts, total[:, None], out=np.ones_like(counts), where=counts > 0), mask=counts == 0)
        priors = np.ma.array(np.rint(np.log(share.data) * SCALE).astype(np.int64), mask=share.mask)
        labels = np.array([self.labels[key] for key in self.number], dtype=float).reshape(counts.shape)
        return top_classes(self.cardinality.sparkSession.sparkContext.broadcast((entries, priors, labels, SCALE)))

    def with_scores(self, model: CountModel, rows: DataFrame, vector: tuple[str, str] = VECTOR, how: str = "inner") -> DataFrame:
        """``rows`` with ``s_j`` and ``label_j`` for each class slot, scored on the columns in ``vector``.

        With ``how="left"`` rows without a model stay, with empty scores.
        """
        k, slots = self.keys, self.slots
        made = [name for j in range(slots) for name in (f"s_{j}", f"label_{j}")]
        if model.counted is None or not self._small():
            model = self._as_tables(rows.sparkSession, model)
            plain = rows.select(*k, "sample_id", F.col(vector[0]).alias("feat_idx"), F.col(vector[1]).alias("feat_val"))
            scores = score_slots(model, self.cardinality, self.dictionary, plain, slots, self.cardinality_rows)
            return rows.join(scores, k + ["sample_id"], how)
        spark = rows.sparkSession
        counts, total, entries = self._weighed(model)
        found = {}
        for key, number in self.number.items():
            if counts[number].any():
                priors = [round(math.log(n / total[number]) * SCALE) if n else None for n in counts[number]]
                found[key] = [*(label if n else None for label, n in zip(self.labels[key], counts[number])), *priors]
        fields = [T.StructField(f"label_{j}", T.DoubleType()) for j in range(slots)] + [T.StructField(f"prior_{j}", T.LongType()) for j in range(slots)]
        numbered = self._numbered(spark, found, fields)
        scored = rows.join(numbered, k, how).withColumn("_sums", summed_weights(spark.sparkContext.broadcast(entries))("_model", *vector))
        sums = {f"s_{j}": F.col(f"prior_{j}") + F.get("_sums", F.lit(j)) for j in range(slots)}
        return scored.withColumns(sums).select(*rows.columns, *made)

    def with_top_class(self, model: CountModel, rows: DataFrame, vector: tuple[str, str] = VECTOR) -> DataFrame:
        """``rows`` with ``pred_label``, ``pred_index`` and ``confidence``, null where there is no model."""
        top = self.top_class(model)
        if top is not None:
            found = rows.join(self.numbers, self.keys, "left").withColumn("_top", top("_model", *vector))
            return found.select(*rows.columns, "_top.*")
        return self.with_scores(model, rows, vector, "left").select(*rows.columns, *[c.alias(n) for n, c in top_class(self.slots).items()])

    def scores(self, model: CountModel, rows: DataFrame) -> DataFrame:
        made = [name for j in range(self.slots) for name in (f"s_{j}", f"label_{j}")]
        return self.with_scores(model, rows).select(*self.keys, "sample_id", *made)

    def predict(self, model: CountModel, rows: DataFrame) -> DataFrame:
        return self.scores(model, rows).select(*self.keys, "sample_id", *[c.alias(n) for n, c in top_class(self.slots).items()])

    def long_scores(self, model: CountModel, rows: DataFrame) -> DataFrame:
        return long_scores(self.scores(model, rows), self.keys, self.slots)

"""Weights of sparse entries as arrays that every task looks its rows' entries up in."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import functions as F


class EntryWeights:
    """One weight for each class slot, by model number, feature and value.

    ``values`` counts the rows of a class that hold an entry (``_model, slot, feat_index, value,
    m``), ``features`` the values a feature takes (``_model, feat_index, k``) and ``classes`` the
    rows of each class by model and slot. Values not counted share the weights of their feature,
    and features without values those of their model. Weights are integers, ``scale`` to the nat,
    so a row's sums do not depend on the order of its entries.
    """

    def __init__(self, values: pa.Table, features: pa.Table, classes: np.ndarray, scale: int):
        models, slots = classes.shape
        column = lambda table, name: table[name].to_numpy().astype(np.int64)
        top = max((pc.max(table["feat_index"]).as_py() or 0 for table in (values, features) if table.num_rows), default=0)
        self.span = top + 2
        # weights of values never counted: by feature, then by model
        every = np.arange(models)
        of_feature = np.append(column(features, "_model"), every)
        self.features = np.append(column(features, "_model") * self.span + column(features, "feat_index"), every * self.span - 1)
        kinds = np.append(column(features, "k"), np.ones(models, np.int64))
        spread = np.log(np.maximum(classes[of_feature] + kinds[:, None], 1))
        # weights of counted values, one row for all classes
        self.distinct = np.unique(values["value"].to_numpy())
        feature = column(values, "_model") * self.span + column(values, "feat_index")
        codes = feature * len(self.distinct) + pd.Index(self.distinct).get_indexer(values["value"].to_numpy())
        self.codes, place = np.unique(codes, return_inverse=True)
        counts = np.zeros((len(self.codes), slots))
        counts[place, column(values, "slot")] = column(values, "m")
        at = pd.Index(self.features)
        home = at.get_indexer(self.codes // max(len(self.distinct), 1))
        missing = home < 0
        home[missing] = at.get_indexer(self.codes[missing] // len(self.distinct) // self.span * self.span - 1)
        rows, ratio = classes[of_feature[home]] + kinds[home, None], counts + 1
        weights = np.where(counts > 0, np.log(ratio / np.maximum(rows, 1)), -spread[home])
        # the last row is for entries without a feature
        self.weights = np.rint(np.concatenate([weights, -spread, np.zeros((1, slots))]) * scale).astype(np.int64)

    def top_class(self, priors: np.ma.MaskedArray, model: np.ma.MaskedArray, sums: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
        """Best slot of each row (the lowest of equals) and its probability; -1 and 0 without a model."""
        known = ~priors.mask[model.filled(0)] & ~model.mask[:, None]
        scores = np.where(known, priors.data[model.filled(0)] + sums, np.iinfo(np.int64).min)
        slot, rows = scores.argmax(axis=1), np.arange(len(scores))
        behind = np.where(known, scores, scores[rows, slot][:, None]) - scores[rows, slot][:, None]
        total = np.where(known, np.exp(behind / scale), 0.0).sum(axis=1)
        return np.where(total > 0, slot, -1), np.divide(1.0, total, out=np.zeros(len(total)), where=total > 0)

    def __getstate__(self) -> dict:
        # lookup tables are built where they are used
        return {name: value for name, value in self.__dict__.items() if not name.startswith("by_")}

    @cached_property
    def by_index(self) -> tuple[pd.Index, pd.Index, pd.Index]:
        return pd.Index(self.distinct), pd.Index(self.codes), pd.Index(self.features)

    def sums(self, model: np.ndarray, feature: np.ndarray, value: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Summed weights of rows that hold ``lengths`` entries each; ``model`` has one number per row."""
        distinct, codes, features = self.by_index
        base = np.repeat(model.astype(np.int64), lengths) * self.span
        known = (feature >= 0) & (feature < self.span - 1)
        own = base + np.where(known, feature, -1)
        rank = distinct.get_indexer(value)
        place = codes.get_indexer(np.where(known & (rank >= 0), own * len(distinct) + rank, -1))
        missed = np.flatnonzero(place < 0)
        if len(missed):
            found = features.get_indexer(own[missed])
            other = found < 0
            found[other] = features.get_indexer(base[missed[other]] - 1)
            place[missed] = len(codes) + found
        place[feature < 0] = len(self.weights) - 1
        ends = np.cumsum(lengths)
        total = np.zeros((len(place) + 1, self.weights.shape[1]), np.int64)
        np.cumsum(self.weights[place], axis=0, out=total[1:])
        return total[ends] - total[ends - lengths]


def _summed(weights: EntryWeights, model: pa.Array, idx: pa.Array, val: pa.Array) -> np.ndarray:
    lengths = pc.fill_null(pc.list_value_length(idx), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    feature = pc.fill_null(idx.flatten(), -1).to_numpy(zero_copy_only=False).astype(np.int64)
    value = pc.fill_null(val.flatten(), np.nan).to_numpy(zero_copy_only=False)
    return weights.sums(pc.fill_null(model, 0).to_numpy(zero_copy_only=False), feature, value, lengths)


def summed_weights(shared: Broadcast):
    """A column function of (model number, indices, values): one sum for each class slot."""

    @F.arrow_udf("array<bigint>")
    def sums(model: pa.Array, idx: pa.Array, val: pa.Array) -> pa.Array:
        found = _summed(shared.value, model, idx, val)
        offsets = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
        return pa.ListArray.from_arrays(offsets, found.ravel())

    return sums.asNondeterministic()  # run once for each row, wherever its result is used


def top_classes(shared: Broadcast):
    """A column function of (model number, indices, values): the most probable class and its probability.

    ``shared`` holds the weights, the priors and labels by model and slot (masked where a
    model lacks the class), and the scale of the weights. Rows without a model get nulls.
    """

    @F.arrow_udf("pred_label double, pred_index int, confidence double")
    def top(model: pa.Array, idx: pa.Array, val: pa.Array) -> pa.Array:
        weights, priors, labels, scale = shared.value
        number = np.ma.array(pc.fill_null(model, 0).to_numpy(zero_copy_only=False), mask=model.is_null().to_numpy(zero_copy_only=False))
        slot, confidence = weights.top_class(priors, number, _summed(weights, model, idx, val), scale)
        none = slot < 0
        columns = [pa.array(labels[number.data, slot], mask=none), pa.array(slot.astype(np.int32), mask=none), pa.array(confidence, mask=none)]
        return pa.StructArray.from_arrays(columns, ["pred_label", "pred_index", "confidence"])

    return top.asNondeterministic()

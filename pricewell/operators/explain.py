"""How much each model input raises or lowers a predicted price."""

from __future__ import annotations

from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewell.operators.model import PriceModel
from pricewell.schemas import FEATURES


def shapley_weights(n: int) -> tuple[np.ndarray, np.ndarray]:
    """All sets of ``n`` inputs as rows of 0 and 1, and each set's weight in every input's contribution.

    An input's contribution is the mean change in price when it joins the inputs before it,
    over all orders of the inputs. Every set counts as often as it comes just before the
    input (negative) or with it as the last one.
    """
    sets = (np.arange(2**n)[:, None] >> np.arange(n)) & 1
    size = sets.sum(axis=1, keepdims=True)
    orders = np.array([factorial(k) * factorial(n - 1 - k) for k in range(n)] + [0], dtype=float) / factorial(n)
    return sets.astype(float), np.where(sets == 1, orders[size - 1], -orders[size])


def input_contributions(model: PriceModel, inputs: list[str] = FEATURES) -> Column:
    """Column: a struct of ``base_price``, the contribution ``by_<input>`` of each input, and ``prediction``.

    The base price is that of a row whose inputs all equal the model's means; with the
    contributions it adds up to the prediction. An input that never varied in training
    contributes nothing. No input may be NULL or NaN.
    """
    mean, std = np.array(model.feature_mean), np.array(model.feature_std)
    varies = std != 0
    layers = [(np.array(w, dtype=float), np.array(b, dtype=float)) for w, b in model.layers]
    label_mean, label_std = model.label_mean, model.label_std
    sets, weights = shapley_weights(len(inputs))
    names = ["base_price", *(f"by_{c}" for c in inputs), "prediction"]

    def explained(*columns: pd.Series) -> pd.DataFrame:
        z = np.where(varies, (np.column_stack(columns) - mean) / np.where(varies, std, 1.0), 0.0)
        out = z[:, None, :] * sets  # the inputs outside a set are at their means
        for depth, (w, b) in enumerate(layers):
            out = out @ w + b
            if depth < len(layers) - 1:
                out = np.maximum(out, 0.0)
        prices = out[:, :, 0] * label_std + label_mean
        return pd.DataFrame(np.column_stack([prices[:, 0], prices @ weights * varies, prices[:, -1]]), columns=names)

    return F.pandas_udf(explained, ", ".join(f"{c} double" for c in names))(*inputs)

"""Naive single-machine reference implementations of the models, used as test oracles."""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from podium.schema import BASE_FEATURES, RUNNER_KEY, FeatureSet


@dataclass
class PreparedData:
    """Design matrix in key order, with a named column per numeric feature and one-hot indicator."""

    keys: list[tuple[str, str]]
    terms: list[str]
    x: np.ndarray
    y: np.ndarray
    train: np.ndarray

    def by_key(self, test_values) -> dict:
        test_keys = [
            key for key, is_train in zip(self.keys, self.train) if not is_train
        ]
        return dict(zip(test_keys, test_values, strict=True))


def prepare(
    df: pd.DataFrame, features: FeatureSet = BASE_FEATURES, train_end=None
) -> PreparedData:
    df = df.sort_values(RUNNER_KEY)
    dates = sorted(set(df.race_date))
    train_mask = (
        df.race_date <= (train_end or dates[3 * len(dates) // 4 - 1])
    ).to_numpy()
    columns = {}
    for name in features.names:
        observed = df[name][train_mask].dropna()
        if observed.empty:
            continue
        if name in features.categorical:
            imputed = df[name].fillna(min(observed.mode()))
            columns.update(
                {f"{name}={value}": imputed == value for value in sorted(set(observed))}
            )
        else:
            imputed = df[name].fillna(observed.median())
            scale = imputed[train_mask].std(ddof=0) if observed.nunique() > 1 else 1
            columns[name] = (imputed - imputed[train_mask].mean()) / scale
    return PreparedData(
        keys=list(zip(df.race_id, df.horse_id)),
        terms=list(columns),
        x=np.column_stack(list(columns.values())).astype(float),
        y=(df.finish_position <= 3).to_numpy(int),
        train=train_mask,
    )


def sigmoid(z):
    return 1 / (1 + np.exp(-z))


def roc_auc(target, score) -> float:
    target = np.asarray(target)
    score = np.asarray(score)
    return float(
        (np.sign(score[target == 1, None] - score[target == 0]).mean() + 1) / 2
    )


def fit_logistic(data: PreparedData) -> tuple[dict[str, float], np.ndarray]:
    """Fit logistic regression by Newton's method and return coefficients and test probabilities."""
    design = np.column_stack([np.ones(len(data.x)), data.x])
    x, y = design[data.train], data.y[data.train]
    weight = len(y) / (2 * np.bincount(y)[y])
    penalty = np.diag([0.0] + [1.0] * len(data.terms))
    beta = np.zeros(x.shape[1])
    for _ in range(12):
        p = sigmoid(x @ beta)
        gradient = x.T @ (weight * (p - y)) + penalty @ beta
        beta -= np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + penalty, gradient)
    return dict(zip(["intercept", *data.terms], beta)), sigmoid(
        design[~data.train] @ beta
    )


def five_nearest_neighbours(data: PreparedData) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices in `data` and distances of each test row's five nearest training rows."""
    train_indices = np.flatnonzero(data.train)
    x_train = data.x[data.train]
    indices, distances = [], []
    for point in data.x[~data.train]:
        squared_distances = np.square(x_train - point).sum(axis=1)
        nearest = squared_distances.round(9).argsort(kind="stable")[:5]
        indices.append(train_indices[nearest])
        distances.append(np.sqrt(squared_distances[nearest]))
    return np.array(indices), np.array(distances)


def best_split(
    x: np.ndarray, response: np.ndarray, weight: np.ndarray
) -> np.ndarray | None:
    """Search all splits and return the left-child mask with the lowest weighted squared error."""
    best_mask, min_error = None, np.inf
    for column in x.T:
        for threshold in np.unique(column[weight > 0])[:-1]:
            left_mask = column <= threshold
            fitted = np.where(
                left_mask,
                np.average(response, weights=weight * left_mask),
                np.average(response, weights=weight * ~left_mask),
            )
            error = (weight * (response - fitted) ** 2).sum()
            if error < min_error - 1e-12:
                best_mask, min_error = left_mask, error
    return best_mask


def gradient_boosting(x: np.ndarray, y: np.ndarray, num_trees: int) -> np.ndarray:
    """Fit gradient-boosted trees of depth 3 and return the training set probabilities."""
    margin = np.full(len(y), np.log(y.mean() / (1 - y.mean())))
    for _ in range(num_trees):
        p = sigmoid(margin)
        leaves = [np.ones(len(y), bool)]
        for _ in range(3):
            left_masks = [best_split(x, y - p, leaf * 1.0) for leaf in leaves]
            leaves = [
                child
                for leaf, mask in zip(leaves, left_masks)
                for child in ([leaf] if mask is None else [leaf & mask, leaf & ~mask])
            ]
        for leaf in leaves:
            margin[leaf] += 0.1 * (y - p)[leaf].sum() / (p * (1 - p))[leaf].sum()
    return sigmoid(margin)


def adaboost_votes(x: np.ndarray, y: np.ndarray, num_trees: int) -> np.ndarray:
    """Return each training row's AdaBoost vote for class 1 in [-1, 1], using explicit row weights."""
    weight = np.full(len(y), 1 / len(y))
    vote = np.zeros(len(y))
    total_alpha = 0.0
    for _ in range(num_trees):
        left_mask = best_split(x, y, weight)
        prediction = np.where(
            left_mask,
            np.average(y, weights=weight * left_mask) > 0.5,
            np.average(y, weights=weight * ~left_mask) > 0.5,
        )
        error = weight[prediction != y].sum()
        alpha = np.log((1 - error) / error)
        vote = vote + alpha * (2 * prediction - 1)
        total_alpha = total_alpha + alpha
        weight[prediction != y] *= (1 - error) / error
        weight /= weight.sum()
    return vote / total_alpha

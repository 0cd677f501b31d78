"""In-memory reference implementations of the deterministic models, written directly from their definitions."""

import numpy as np
import pandas as pd

LABEL = "salary_average"
CATEGORICAL_COLUMNS = ["country", "state", "role"]
LOCATION_COLUMNS = ["country", "state", "city"]


def read(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def read_salary_tables(
    data_dir: str,
) -> tuple[pd.DataFrame, pd.DataFrame, pd.DataFrame]:
    train = (
        read(data_dir, "salary_train")
        .dropna(subset=LABEL)
        .sort_values("id", ignore_index=True)
    )
    return train, read(data_dir, "salary_test"), read(data_dir, "cost_of_living")


def rmspe(actual, predicted) -> float:
    actual, predicted = np.broadcast_arrays(actual, predicted)
    return 100 * np.sqrt(
        np.mean((1 - predicted[actual != 0] / actual[actual != 0]) ** 2)
    )


def rmspe_relative_to_baseline(
    data_dir: str, predictions: pd.DataFrame, column: str = LABEL
) -> float:
    """Return the holdout RMSPE divided by that of a baseline that always predicts the mean training salary."""
    scored = predictions.merge(
        read(data_dir, "salary_truth").rename(columns={LABEL: "actual"})
    )
    return rmspe(scored.actual, scored[column]) / rmspe(
        scored.actual, read(data_dir, "salary_train")[LABEL].mean()
    )


def standardise(
    df: pd.DataFrame, reference_df: pd.DataFrame | None = None
) -> pd.DataFrame:
    reference_df = df if reference_df is None else reference_df
    has_variance = reference_df.nunique() > 1
    return (
        df - reference_df.mean().where(has_variance, reference_df.min())
    ) / reference_df.std(ddof=0).where(has_variance, 1)


def least_squares(inputs, targets, penalty: float = 0.0) -> tuple[np.ndarray, float]:
    inputs = np.asarray(inputs, float)
    targets = np.asarray(targets, float)
    augmented = np.vstack(
        [inputs - inputs.mean(axis=0), np.sqrt(penalty) * np.eye(inputs.shape[1])]
    )
    weights = np.linalg.lstsq(
        augmented,
        np.append(targets - targets.mean(), np.zeros(inputs.shape[1])),
        rcond=1e-9,
    )[0]
    return weights, targets.mean() - inputs.mean(axis=0) @ weights


def principal_axes(df: pd.DataFrame, n_components: int) -> np.ndarray:
    axes = np.linalg.svd(df - df.mean(), full_matrices=False)[2][:n_components]
    return np.column_stack(
        [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes]
    )


def indicators(df: pd.DataFrame, train: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame(
        {
            f"{column}={value!r}": (
                df[column].isna() if value is None else df[column] == value
            )
            for column in CATEGORICAL_COLUMNS
            for value in train[column].unique()
        },
        dtype=float,
    )


def ordered_folds(n_rows: int, n_folds: int = 5) -> np.ndarray:
    return np.repeat(
        range(1, n_folds + 1),
        [len(fold) for fold in np.array_split(range(n_rows), n_folds)],
    )


def build_baseline_features(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Build the six baseline features for the training and test sets."""
    train, test, costs = read_salary_tables(data_dir)
    prices = (
        costs.filter(like="col_").astype(float).pipe(lambda df: df.fillna(df.median()))
    )
    basic = prices[["col_1", "col_2", "col_3", "col_14", "col_15"]].mean(axis=1)
    housing = prices.col_1.fillna(basic)
    transport = prices.col_2.fillna(basic)
    cost_indices = pd.DataFrame(
        {"basic": basic, "housing": housing, "transport": transport}
    )
    cost_indices = pd.concat(
        [cost_indices.mean(axis=1).rename("overall"), cost_indices], axis=1
    ).add_prefix("cost_")
    location_costs = (
        costs[LOCATION_COLUMNS]
        .join(cost_indices)
        .groupby(LOCATION_COLUMNS, dropna=False, as_index=False)
        .mean()
    )
    x_train, x_test = (
        df.merge(location_costs, how="left", on=LOCATION_COLUMNS)[cost_indices.columns]
        for df in (train, test)
    )
    role_freqs = train.role.value_counts() / len(train)
    x_test = x_test.fillna(x_train.median()).assign(
        role_freq=test.role.map(role_freqs).fillna(role_freqs.median())
    )
    x_train = x_train.fillna(x_train.median()).assign(
        role_freq=train.role.map(role_freqs)
    )
    for df in (x_train, x_test):
        df["cost_role_interaction"] = df.cost_overall * df.role_freq
    return x_train.fillna(x_train.median()), x_test


def state_components(
    data_dir: str, n_price_columns: int, impute_from_states: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the five standardised principal components of state-level costs for the training and test sets."""
    x_train, x_test = unscaled_state_components(
        data_dir, n_price_columns, impute_from_states
    )
    return x_train / x_train.std(axis=0), x_test / x_train.std(axis=0)


def unscaled_state_components(
    data_dir: str, n_price_columns: int, impute_from_states: bool
) -> list[np.ndarray]:
    train, test, costs = read_salary_tables(data_dir)
    price_columns = [f"col_{i}" for i in range(1, n_price_columns + 1)]
    state_costs = costs.groupby(["country", "state"])[price_columns].median()
    state_costs = state_costs.fillna(
        (state_costs if impute_from_states else costs[price_columns]).median()
    ).dropna(axis=1)
    x_train, x_test = (
        df.merge(state_costs.reset_index(), how="left")[state_costs.columns]
        for df in (train, test)
    )
    x_train, x_test = x_train.fillna(x_train.median()), x_test.fillna(x_train.median())
    return [
        ((df - x_train.mean()) @ principal_axes(x_train, 5)).to_numpy()
        for df in (x_train, x_test)
    ]


def fit_logistic_weights(
    inputs: np.ndarray, labels: np.ndarray, learning_rate: float, epochs: int
) -> np.ndarray:
    weights = np.zeros(inputs.shape[1])
    for _ in range(epochs):
        weights -= (
            learning_rate
            * inputs.T
            @ (sigmoid(inputs @ weights) - labels)
            / len(labels)
        )
    return weights


def train_reference_network(
    layers: list,
    inputs: np.ndarray,
    targets: np.ndarray,
    learning_rate: float,
    epochs: int,
) -> list[np.ndarray]:
    """Train a three-layer network by gradient descent. Row 0 of each weight matrix holds the biases."""
    w1, w2, w3 = (np.array(layer) for layer in layers)
    for _ in range(epochs):
        hidden1 = sigmoid(inputs @ w1[1:] + w1[0])
        hidden2 = sigmoid(hidden1 @ w2[1:] + w2[0])
        delta3 = 2 * (hidden2 @ w3[1:] + w3[0] - targets[:, None])
        delta2 = delta3 @ w3[1:].T * hidden2 * (1 - hidden2)
        delta1 = delta2 @ w2[1:].T * hidden1 * (1 - hidden1)
        updates = [(w1, inputs, delta1), (w2, hidden1, delta2), (w3, hidden2, delta3)]
        for layer, layer_inputs, delta in updates:
            layer -= (
                learning_rate
                / len(targets)
                * np.vstack([delta.sum(axis=0), layer_inputs.T @ delta])
            )
    return [w1, w2, w3]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2

"""Calm and turbulent regimes: a two-state hidden Markov model for every instrument.

Each state has its own mean and variance of the daily return. The models are fitted by expectation
maximisation (EM) with Hamilton's filter and Kim's smoother, accelerated by the squared extrapolation (SQUAREM)
of Varadhan and Roland (2008), and each is run until its objective converges. The computation is vectorised
across a tile of symbols, so the Python loop runs over days rather than rows.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, date_from_unix_date, inline, when

from marketloom.models.profiles import (
    MIN_RETURNS,
    iter_tiles,
    build_return_profiles,
    drop_constant_profiles,
)

# Initial mean, variance and persistence (self-transition probability) of each state, for standardised returns.
_INITIAL_PARAMS = np.array([[0.0, 0.0], [0.5, 2.0], [0.95, 0.9]])
# The initial parameters act as a prior worth this many days, which keeps a rarely visited state from collapsing.
_PRIOR_DAYS = 2.0
_MIN_VARIANCE = 1e-3
# Returns are clipped at this many standard deviations, so that one bad price cannot form its own regime.
_MAX_DEVIATIONS = 6.0
# A fit has converged when an iteration improves the log posterior by less than this.
_TOLERANCE = 1e-10
# Bounds on the extrapolated mean, variance and persistence.
_PARAM_LOWER_BOUNDS = np.reshape([-_MAX_DEVIATIONS, _MIN_VARIANCE, 1e-4], (3, 1, 1))
_PARAM_UPPER_BOUNDS = np.reshape([_MAX_DEVIATIONS, 1e3, 1 - 1e-6], (3, 1, 1))

_DAILY_COLUMNS = ("filtered_probability", "turbulent_probability")
_FITTED_COLUMNS = (
    "calm_volatility",
    "turbulent_volatility",
    "calm_persistence",
    "turbulent_persistence",
    "log_likelihood",
)


def _log_densities(returns: np.ndarray, params: np.ndarray) -> list[np.ndarray]:
    means, variances, _ = params
    return [
        -0.5
        * ((returns - means[s]) ** 2 / variances[s] + np.log(2 * np.pi * variances[s]))
        for s in (0, 1)
    ]


def _forward_backward(
    returns: np.ndarray, params: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the predicted, filtered and smoothed probabilities of state 1 for each day.

    ``returns`` has a row per time step and a column per symbol, padded with NaN after a symbol's last day.
    """
    log_densities = _log_densities(returns, params)
    persistence = params[2]
    likelihood_ratios = np.exp(
        np.nan_to_num(log_densities[1] - log_densities[0]).clip(-200, 200)
    )
    entry_prob = 1 - persistence[0]
    autocorrelation = persistence[0] + persistence[1] - 1
    predicted, filtered, smoothed = np.empty((3, *returns.shape))
    prob = 0.5
    for step, ratio in enumerate(likelihood_ratios):
        predicted[step] = prob
        filtered[step] = prob * ratio / (prob * ratio + 1 - prob)
        prob = entry_prob + autocorrelation * filtered[step]
    prob_given_exit = filtered[:-1] * (1 - persistence[1]) / (1 - predicted[1:])
    gain = filtered[:-1] * persistence[1] / predicted[1:] - prob_given_exit
    smoothed[-1] = filtered[-1]
    for step in range(len(returns) - 2, -1, -1):
        smoothed[step] = prob_given_exit[step] + gain[step] * smoothed[step + 1]
    return predicted, filtered, smoothed.clip(0, 1)


def _log_likelihood(
    returns: np.ndarray, params: np.ndarray, predicted: np.ndarray
) -> np.ndarray:
    log_densities = np.nan_to_num(_log_densities(returns, params))
    daily_log_likelihood = np.logaddexp(
        log_densities[0] + np.log1p(-predicted), log_densities[1] + np.log(predicted)
    )
    return _sum_over_days(daily_log_likelihood * np.isfinite(returns))


def _sum_over_days(daily_values: np.ndarray) -> np.ndarray:
    """Sum sequentially, so that a symbol's floating-point result does not depend on the shape of its tile."""
    return np.cumsum(daily_values, axis=0)[-1]


def _log_prior(params: np.ndarray) -> np.ndarray:
    (means, variances, persistence), (_, prior_variances, prior_persistence) = (
        params,
        _INITIAL_PARAMS[..., None],
    )
    emission_term = -0.5 * (
        (means**2 + prior_variances) / variances + np.log(variances)
    )
    return _PRIOR_DAYS * (
        emission_term
        + prior_persistence * np.log(persistence)
        + (1 - prior_persistence) * np.log1p(-persistence)
    ).sum(axis=0)


def _em_step(returns: np.ndarray, params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run one EM step. Return the updated parameters, which are never worse, and the log posterior of ``params``."""
    is_observed = np.isfinite(returns)
    values = np.nan_to_num(returns)
    state1_probs = np.stack(_forward_backward(returns, params))
    updated_params = np.empty_like(params)
    for state, (predicted, filtered, smoothed) in enumerate(
        (1 - state1_probs, state1_probs)
    ):
        _, prior_variance, prior_persistence = _INITIAL_PARAMS[:, state]
        weight = smoothed * is_observed
        total_weight = _sum_over_days(weight) + _PRIOR_DAYS
        mean = _sum_over_days(weight * values) / total_weight
        variance = (
            _sum_over_days(weight * (values - mean) ** 2)
            + _PRIOR_DAYS * (prior_variance + mean**2)
        ) / total_weight
        self_transitions = _sum_over_days(
            filtered[:-1] * params[2, state] * weight[1:] / predicted[1:]
        )
        visits = _sum_over_days(smoothed[:-1] * is_observed[1:])
        persistence = (self_transitions + _PRIOR_DAYS * prior_persistence) / (
            visits + _PRIOR_DAYS
        )
        updated_params[:, state] = mean, variance.clip(_MIN_VARIANCE), persistence
    return updated_params, _log_likelihood(
        returns, params, state1_probs[0]
    ) + _log_prior(params)


def _accelerated_em_step(
    returns: np.ndarray, params: np.ndarray, max_step: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run one SQUAREM iteration: two EM steps, then an extrapolation that is rejected where it lowers the objective.

    Return the updated parameters, the objective improvement and a mask of accepted extrapolations.
    """
    params1, objective0 = _em_step(returns, params)
    params2, objective1 = _em_step(returns, params1)
    first_diff = params1 - params
    second_diff = params2 - 2 * params1 + params
    step_size = (
        np.abs(first_diff).max(axis=(0, 1))
        / np.abs(second_diff).max(axis=(0, 1)).clip(1e-300)
    ).clip(1, max_step)
    candidate_params, candidate_objective = _em_step(
        returns,
        (params + 2 * step_size * first_diff + step_size**2 * second_diff).clip(
            _PARAM_LOWER_BOUNDS, _PARAM_UPPER_BOUNDS
        ),
    )
    accepted = candidate_objective >= objective1
    return (
        np.where(accepted, candidate_params, params2),
        np.where(accepted, candidate_objective, objective1) - objective0,
        accepted,
    )


def _fit(returns: np.ndarray) -> np.ndarray:
    """Fit one model per column. Convergence is checked per column, so results do not depend on tiling.

    The objective is bounded and must increase for a column to stay active, so no iteration limit is needed.
    """
    params = np.repeat(_INITIAL_PARAMS[:, :, None], returns.shape[1], axis=2)
    active_cols = np.arange(returns.shape[1])
    max_step = np.ones(returns.shape[1])
    while len(active_cols):
        params[:, :, active_cols], improvement, accepted = _accelerated_em_step(
            returns[:, active_cols], params[:, :, active_cols], max_step[active_cols]
        )
        max_step[active_cols] = (
            max_step[active_cols] * np.where(accepted, 2, 0.25)
        ).clip(1, 1e6)
        active_cols = active_cols[improvement > _TOLERANCE]
    return params


def _label_tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for tile in iter_tiles(batches):
        lengths = tile["returns"].map(len).to_numpy()
        returns = np.full((lengths.max(), len(tile)), np.nan)
        returns.T[np.arange(len(returns)) < lengths[:, None]] = np.concatenate(
            tile["returns"].to_list()
        )
        mean, stddev = (
            tile["returns"].map(statistic).to_numpy() for statistic in (np.mean, np.std)
        )
        z_scores = ((returns - mean) / stddev).clip(-_MAX_DEVIATIONS, _MAX_DEVIATIONS)
        params = _fit(z_scores)
        params = np.where(params[1, 0] > params[1, 1], params[:, ::-1], params)
        predicted, *posteriors = _forward_backward(z_scores, params)
        daily_probs = (
            [symbol_probs[:n] for symbol_probs, n in zip(probs.T, lengths)]
            for probs in posteriors
        )
        log_likelihood = _log_likelihood(
            z_scores, params, predicted
        ) - lengths * np.log(stddev)
        model_stats = [*stddev * params[1] ** 0.5, *params[2], log_likelihood]
        yield tile.assign(
            **dict(zip(_DAILY_COLUMNS, daily_probs)),
            **dict(zip(_FITTED_COLUMNS, model_stats)),
        )


def hidden_regimes(bars: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Label each daily return with the probability that its instrument was in the turbulent regime that day.

    ``turbulent_probability`` uses the whole history and determines ``regime``. ``filtered_probability``
    uses the fitted model but only the returns up to that day. The other columns describe the model:
    each regime's daily volatility and self-transition probability, and the history's ``log_likelihood``.
    """
    profiles = drop_constant_profiles(build_return_profiles(bars, min_returns))
    added_fields = [
        *(f"{name} array<double>" for name in _DAILY_COLUMNS),
        *(f"{name} double" for name in _FITTED_COLUMNS),
    ]
    return (
        profiles.mapInPandas(
            _label_tiles, ", ".join([profiles.schema.toDDL(), *added_fields])
        )
        .select(
            "symbol",
            inline(arrays_zip("days", "returns", *_DAILY_COLUMNS)),
            *_FITTED_COLUMNS,
        )
        .select(
            "symbol",
            date_from_unix_date("days").alias("date"),
            col("returns").alias("daily_return"),
            when(col("turbulent_probability") > 0.5, "turbulent")
            .otherwise("calm")
            .alias("regime"),
            *reversed(_DAILY_COLUMNS),
            *_FITTED_COLUMNS,
        )
    )

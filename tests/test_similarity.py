"""Tests for peers, clusters, nearest neighbors and the principal factor against brute-force NumPy results."""

import numpy as np
import pandas as pd
import pytest

from marketloom.models import neighbors
from marketloom.models.factor import principal_factor
from marketloom.models.neighbors import similar_instruments
from marketloom.models.peers import comovement_clusters, correlated_peers
from marketloom.models.risk import risk_clusters
from marketloom.operators.returns import daily_returns
from marketloom.queries import models
from tests.builders import PRICES_SCHEMA, price_path
from tests.compare import assert_rows

_PEER_GROUPS_SCHEMA = "symbol string, peer_group string"


def _bars(rows, returns):
    return rows(
        PRICES_SCHEMA,
        *(bar for symbol, path in returns.items() for bar in price_path(symbol, path)),
    )


def _pivot_returns(bars, min_returns=60):
    """Pivot daily returns to one row per date and one column per symbol."""
    returns = (
        daily_returns(bars)
        .toPandas()
        .pivot(index="date", columns="symbol", values="daily_return")
    )
    return returns.loc[:, returns.count() >= min_returns].sort_index(axis=1)


@pytest.fixture(scope="module")
def market(rows):
    """Build bars for 12 industries of 10 symbols with missing days, plus duplicate, constant, short and initially flat series."""
    rng, num_days = np.random.default_rng(0), 130
    market_factor = rng.normal(size=num_days)
    industry_factors = rng.normal(size=(12, num_days))
    returns = {}
    for n in range(120):
        path = (
            0.5 * market_factor + industry_factors[n % 12] + rng.normal(size=num_days)
        ) * rng.uniform(0.003, 0.02)
        returns[f"S{n:03}"] = np.where(rng.random(num_days) < 0.05, np.nan, path)
    returns["TWIN"], returns["FROZEN"], returns["SHORT"] = (
        returns["S000"],
        np.zeros(num_days),
        returns["S001"][:40],
    )
    returns["EARLY"], returns["LATE"] = (
        rng.normal(0, 0.01, 65),
        np.r_[np.zeros(70), rng.normal(0, 0.01, 60)],
    )
    return _bars(rows, returns)


@pytest.mark.parametrize("tile_symbols", [1000, 25])
def test_correlated_peers_are_exact_regardless_of_tile_size(rows, market, tile_symbols):
    returns = _pivot_returns(market, 1)
    groups = dict.fromkeys(returns, "big") | {
        "S007": None,
        "EARLY": "pair",
        "LATE": "pair",
    }
    correlations = returns.corr(min_periods=60).round(12)
    overlap_counts = returns.notna().T.astype(int) @ returns.notna()
    expected = []
    for symbol, group in groups.items():
        peers = [
            p
            for p in returns
            if p != symbol
            and group
            and groups[p] == group
            and pd.notna(correlations[symbol][p])
        ]
        for rank, peer in enumerate(
            sorted(peers, key=lambda p: (-correlations[symbol][p], p))[:3], start=1
        ):
            expected.append(
                (
                    symbol,
                    rank,
                    peer,
                    correlations[symbol][peer],
                    int(overlap_counts[symbol][peer]),
                )
            )
    assert_rows(
        correlated_peers(
            market,
            rows(_PEER_GROUPS_SCHEMA, *groups.items()),
            tile_symbols=tile_symbols,
        ),
        expected,
    )


@pytest.mark.parametrize("tile_symbols", [1000, 4])
def test_transitively_linked_symbols_form_one_cluster_regardless_of_tile_size(
    rows, tile_symbols
):
    rng = np.random.default_rng(1)
    shocks = rng.normal(0, 0.005, (16, 400))
    symbols = [f"C{n:02}" for n in rng.permutation(14)]
    # Adjacent symbols in the chain share two of their three shocks; other pairs share at most one.
    returns = {
        symbol: shocks[n : n + 3].sum(axis=0) for n, symbol in enumerate(symbols)
    }
    returns |= {"OUTSIDER": returns["C00"], "FROZEN": np.zeros(400), "NEW": []}
    groups = rows(
        _PEER_GROUPS_SCHEMA,
        *((symbol, "other" if symbol == "OUTSIDER" else "chain") for symbol in returns),
    )
    chain = [
        (symbol, "C00", 14, 1 if symbol in (symbols[0], symbols[-1]) else 2)
        for symbol in symbols
    ]
    singletons = [(symbol, symbol, 1, 0) for symbol in ("OUTSIDER", "FROZEN", "NEW")]
    assert_rows(
        comovement_clusters(_bars(rows, returns), groups, tile_symbols=tile_symbols),
        chain + singletons,
    )


def _recall(result, bars):
    """Verify cosine similarities and their ranking, then return recall@5."""
    returns = _pivot_returns(bars).fillna(0)
    unit_vectors = (returns / np.linalg.norm(returns, axis=0)).dropna(axis=1)
    similarities = unit_vectors.T @ unit_vectors
    result = result.toPandas()
    hits = []
    assert set(result.symbol) == set(unit_vectors)
    for symbol, matches in result.sort_values("place").groupby("symbol"):
        exact_top_k = similarities[symbol].drop(symbol).nlargest(5)
        assert list(matches.place) == list(range(1, len(exact_top_k) + 1))
        assert matches.neighbor.is_unique and symbol not in set(matches.neighbor)
        assert list(matches.similarity) == pytest.approx(
            list(similarities[symbol][matches.neighbor]), abs=1e-9
        )
        assert list(zip(-matches.similarity, matches.neighbor)) == sorted(
            zip(-matches.similarity, matches.neighbor)
        )
        hits.extend(matches.similarity >= exact_top_k.min() - 1e-9)
    return np.mean(hits)


def test_approximate_neighbor_search_has_high_recall(market, archive):
    assert _recall(similar_instruments(market), market) >= 0.95
    assert (
        _recall(
            models.approx_similar_instruments(archive.spark, archive.folder),
            archive.current_bars(),
        )
        >= 0.95
    )


def test_single_sort_lowers_recall_but_returns_k_neighbors_per_symbol(market):
    assert _recall(similar_instruments(market, effort=0.01), market) < 0.95


@pytest.mark.parametrize("max_broadcast", [0, 1000])
def test_early_pruning_reduces_matches_without_changing_top_candidates(
    spark, monkeypatch, max_broadcast
):
    rng = np.random.default_rng(0)
    find_matches = neighbors._matches
    match_batches = []
    signatures = [
        (f"S{n}", rng.bytes(neighbors.SIGNATURE_BITS // 8)) for n in range(900)
    ]
    signatures_df = spark.createDataFrame(signatures, "symbol string, signature binary")
    unpruned_matches = find_matches(
        signatures_df.selectExpr("*", "0 as floor"), 900, range(30), 8
    )

    def matches_spy(*args):
        match_batches.append(find_matches(*args))
        return match_batches[-1]

    monkeypatch.setattr(neighbors, "_matches", matches_spy)
    monkeypatch.setattr(neighbors, "MAX_BROADCAST_SIGNATURES", max_broadcast)
    assert_rows(
        neighbors._select_top_candidates(signatures_df, 20, 8, 1.0),
        neighbors.merge_top_k(unpruned_matches.distinct(), 20),
    )
    assert (
        sum(matches.count() for matches in match_batches) < unpruned_matches.count() / 2
    )


def test_neighbor_search_is_exact_for_three_symbols_and_empty_for_one(market):
    small_market = market.where("symbol in ('S000', 'S001', 'TWIN')")
    assert _recall(similar_instruments(small_market), small_market) == 1
    assert similar_instruments(market.where("symbol = 'TWIN'")).isEmpty()


def _expected_factor(bars):
    returns = _pivot_returns(bars)
    returns = returns.loc[:, returns.nunique() > 1]
    matrix = ((returns - returns.mean()) / returns.std(ddof=0)).fillna(0).to_numpy()
    _, singular_values, components = np.linalg.svd(matrix, full_matrices=False)
    loadings = components[0] * np.sign(components[0].sum())
    return [
        (symbol, loading, singular_values[0] ** 2 / (matrix**2).sum())
        for symbol, loading in zip(returns, loadings)
    ]


@pytest.mark.parametrize("basis_width", [500, 40])
def test_principal_factor_matches_leading_singular_vector_with_full_or_partial_basis(
    market, basis_width
):
    assert_rows(
        principal_factor(market, basis_width=basis_width), _expected_factor(market)
    )


def test_archive_principal_factor_matches_numpy_svd(archive):
    assert_rows(
        models.principal_market_factor(archive.spark, archive.folder),
        _expected_factor(archive.current_bars()),
    )


def _check_clusters(result, bars):
    returns = _pivot_returns(bars)
    result = result.toPandas().sort_values(["volatility", "symbol"]).set_index("symbol")
    features = result[["mean_return", "volatility"]]
    assert_rows(features.itertuples(), zip(returns, returns.mean(), returns.std()))
    points = ((features - features.mean()) / features.std(ddof=0)).fillna(0)

    def compute_squared_distances(labels):
        return ((points - points.groupby(labels).transform("mean")) ** 2).sum(axis=1)

    centroids = points.groupby(result.cluster).mean().to_numpy()
    min_squared_distances = (
        ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
    )
    assert set(result.cluster) <= {0, 1, 2, 3}
    assert (
        compute_squared_distances(result.cluster) <= min_squared_distances + 1e-12
    ).mean() >= 0.99
    assert (
        compute_squared_distances(result.cluster).sum()
        <= compute_squared_distances(4 * np.arange(len(result)) // len(result)).sum()
        + 1e-12
    )


def test_risk_clusters_converge_and_are_no_worse_than_volatility_quartiles(
    market, archive
):
    _check_clusters(risk_clusters(market), market)
    _check_clusters(
        models.instrument_risk_clusters(archive.spark, archive.folder),
        archive.current_bars(),
    )


@pytest.mark.parametrize(
    "model", [similar_instruments, principal_factor, risk_clusters]
)
def test_insufficient_history_returns_no_rows(rows, model):
    assert model(_bars(rows, {"NEW": [0.01, 0.02]})).collect() == []

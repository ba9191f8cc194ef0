"""Tests for online factor updates, which must be exact without shuffling a factor vector per rating."""

import numpy as np
import pyarrow as pa
import pytest

from habitlens.limits import MATRIX_ROWS
from habitlens.operators.online_factors import mean_vector, get_initial_vectors
from habitlens.operators.ratings import aggregate_rating_cells
from habitlens.operators.recommend import FactorModel, predict_cells
from habitlens.plans.steps import load_factor_model
from habitlens.sources.tables import read_table
from tests.helpers import get_query_plan, settings, load_vectors, write_tables

N_USERS, N_MOVIES = 300, 6

# Five movies rated by every user (some twice), plus one with too few raters to justify a Gram matrix.
RATINGS = [
    (user, n % 5, (user + n) % 4 + 1, 0) for user in range(N_USERS) for n in range(7)
]
RATINGS += [(user, 5, 2, 0) for user in range(0, N_USERS, 100)]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    noise = (
        np.random.default_rng(0).normal(size=(N_USERS + N_MOVIES, 50)) / 3
    ).tolist()
    factors = {
        "user_factors": enumerate(noise[:N_USERS]),
        "movie_factors": enumerate(noise[N_USERS:]),
    }
    return write_tables(tmp_path_factory.mktemp("batch"), ratings=RATINGS, **factors)


@pytest.fixture
def batch(spark, data_dir):
    """Yield rating cells and their initial factors, with a matrix row limit that fits the movies but not the users."""
    with settings(
        spark, {MATRIX_ROWS.setting: 10, "spark.sql.autoBroadcastJoinThreshold": 1}
    ):
        cells = aggregate_rating_cells(read_table(spark, data_dir, "ratings"))
        model = load_factor_model(spark, data_dir)
        initial_factors = (
            get_initial_vectors(factors, cells, mean_vector(factors))
            for factors in (model.users, model.movies)
        )
        yield cells, FactorModel(*initial_factors)


def test_predict_cells_does_not_shuffle_movie_vectors(batch):
    shuffles = [
        node
        for node in get_query_plan(predict_cells(*batch)).split("\n\n")
        if ") Exchange\n" in node
    ]
    assert shuffles and not any("movie_features" in node for node in shuffles)

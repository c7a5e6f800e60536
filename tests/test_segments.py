from datetime import datetime

import numpy as np
import pytest
from duebook.plans.book import RawBook
from duebook.segments import queries
from duebook.segments.model import SegmentModel
from duebook.segments.naming import THRESHOLD_COLUMNS, THRESHOLD_QUANTILES
from duebook.segments.profiles import BEHAVIOUR
from tests.helpers import get_data_dir, run_sql_definition_as_pandas

NOW = datetime(2025, 12, 31)


@pytest.fixture(scope="module")
def folder():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="module")
def behaviour(folder):
    return (
        run_sql_definition_as_pandas(folder, "payer_profiles")
        .set_index("id_pagador")[list(BEHAVIOUR)]
        .astype(float)
    )


@pytest.fixture(scope="module")
def zscores(behaviour):
    return ((behaviour - behaviour.mean()) / behaviour.std(ddof=0)).to_numpy()


def align_by_payer(df, behaviour):
    return (
        df.toPandas()
        .set_index("id_pagador", verify_integrity=True)
        .loc[behaviour.index]
    )


def expected_segment_names(behaviour, cluster_ids, names):
    cluster_means = behaviour.groupby(cluster_ids).transform("mean")
    return np.select(
        [
            cluster_means[f] > behaviour[f].quantile(q)
            for f, q in THRESHOLD_QUANTILES.items()
        ],
        names[:3],
        names[3],
    )


def test_segment_model_save_load_round_trip(spark, warehouse, folder):
    model = RawBook(spark, folder).segment_model
    assert SegmentModel.load(warehouse) is None
    model.save(warehouse)
    assert SegmentModel.load(warehouse) == model

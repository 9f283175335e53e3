"""Vote-table storage, incremental appends, stream replay and report refreshes.

Rows are made up for the test.
"""

import datetime as dt
import json
import os

import pytest
from plenaria.plans.load import Dimensions, build_vote_table
from plenaria.schemas import VOTE_SCHEMA
from plenaria.session import work_dir


def vote(mid, rc, day, vote="Sim", guidance="Sim", term="T", description="Party X"):
    return (mid, f"Name {mid}", "SP", "PX", description, vote, guidance, day, "10:00", term, rc, "PL", "1", "2020")


@pytest.fixture(scope="module")
def stored(spark):
    rows = [
        vote("1", "a", dt.date(2020, 3, 1)),
        vote("1", "a", dt.date(2020, 3, 1)),
        vote("2", "a", dt.date(2020, 3, 1), description=" "),
        vote("007", "b", dt.date(2020, 3, 2), guidance="", term=None, description='Partido "Q", novo'),
    ]
    return spark.createDataFrame(rows, VOTE_SCHEMA)


def doc(rc_session, members, day="2/3/2021", fetched=dt.datetime(2021, 3, 3)):
    ballots = [(f"Name {m}", m, "PX", "SP", "Sim") for m in members]
    return ("PL", "1", "2020", ([("s", day, "10:00", "o", rc_session, ([("GOV.", "Sim")],), (ballots,))],), fetched)


def test_jobs_that_write_need_a_shared_folder(spark):
    folder = spark.conf.get("spark.checkpoint.dir")
    session = spark.newSession()
    assert work_dir(session) == folder

    class Unset:
        conf = type("Conf", (), {"get": staticmethod(lambda key, default: default)})

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_dir(Unset)

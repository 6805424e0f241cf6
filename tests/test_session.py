"""Test shared folder resolution for intermediate results and concurrent execution of actions."""

import time
from types import SimpleNamespace

import pytest

from plumeline.session import SHARED_FOLDER_SETTING, run_concurrently, get_shared_folder
from tests.support import Stopped, stop


def make_stub_session(conf):
    return SimpleNamespace(
        conf=conf, sparkContext=SimpleNamespace(getCheckpointDir=lambda: None)
    )


def test_uses_configured_shared_folder():
    session = make_stub_session(
        {"spark.master": "yarn", SHARED_FOLDER_SETTING: "hdfs:///shared/"}
    )
    assert get_shared_folder(session) == "hdfs:///shared"


def test_only_local_session_falls_back_to_temp_folder():
    assert get_shared_folder(make_stub_session({"spark.master": "local[2]"}))
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(make_stub_session({"spark.master": "yarn"}))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    finished = []

    def slow_action():
        time.sleep(0.2)
        finished.append(True)

    with pytest.raises(Stopped):
        run_concurrently(spark, stop, slow_action)
    assert finished

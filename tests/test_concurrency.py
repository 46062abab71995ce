"""Tests for concurrent step execution."""

from __future__ import annotations

from threading import Barrier

from starloom.concurrency import map_concurrently


def test_steps_inherit_local_properties_but_do_not_share_them(spark):
    sc, write_barrier = spark.sparkContext, Barrier(2)

    def run_step(name: str) -> str:
        sc.setLocalProperty("owner", f"{sc.getLocalProperty('owner')} {name}")
        write_barrier.wait()
        return sc.getLocalProperty("owner")

    sc.setLocalProperty("owner", "caller")
    assert map_concurrently(spark, run_step, "ab") == ["caller a", "caller b"]
    sc.setLocalProperty("owner", None)

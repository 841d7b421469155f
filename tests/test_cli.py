"""Tests for the command-line interface."""

import re

import pytest

from storytide import catalog
from storytide.cli import main
from storytide.schemas import BRONZE, DOMAIN_STATS
from storytide.sources.dataset import Dataset
from storytide.sources.inbox import Inbox
from tests.support import NOW, ago, assert_matches_definition, frame, raw, write_dataset


def test_list_describes_every_job(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == sorted(catalog.discover_jobs())


def test_describe_prints_job_output_description(capsys):
    main(["describe", "domain_stats"])
    assert "One row per domain" in capsys.readouterr().out


def test_top_shows_rankings_written_by_refresh(spark, tmp_path, warehouse, capsys):
    bronze = [
        raw(
            n,
            "story",
            1,
            {"title": title, "time": int(NOW.timestamp())},
            poll_id=f"p{n}",
        )
        | {"polled_at": ago(hours=2 - n)}
        for n, title in enumerate(["draft", "comet comet tail"], 1)
    ]
    main(["refresh", write_dataset(tmp_path / "input", bronze=bronze), warehouse.root])

    def get_top_keywords(*options):
        capsys.readouterr()
        main(["top", warehouse.root, *options])
        return re.findall("draft|comet|tail", capsys.readouterr().out)

    assert get_top_keywords("-n", "1") == ["comet"]
    assert get_top_keywords("--poll", "p1") == ["draft"]


def test_stream_once_processes_inbox(spark, small_sample_dir, tmp_path, warehouse):
    inbox = Inbox(spark, str(tmp_path / "inbox"))
    inbox.deliver(BRONZE, Dataset(spark, small_sample_dir).bronze)
    options = ["--once", "--seed", small_sample_dir]
    main(["stream", "snapshots", inbox.folder, warehouse.root, *options])
    snapshots_df = warehouse.snapshots.read()
    assert_matches_definition(snapshots_df, "promote_story_snapshots", small_sample_dir)


def test_rejects_timestamp_without_timezone(capsys):
    with pytest.raises(SystemExit):
        main(["publish", "warehouse", "--since", "2026-08-20T12:00"])
    assert "with a zone" in capsys.readouterr().err


def test_top_shows_domain_trend_as_of_requested_poll(spark, warehouse, capsys):
    stats = [
        {
            "domain": "a.test",
            "poll_id": label[0],
            "story_count": 1,
            "trend_direction": label,
        }
        | {"computed_at": ago(days=days)}
        for label, days in (("falling", 2), ("rising", 0))
    ]
    warehouse.domains.append(frame(spark, DOMAIN_STATS, stats))
    for options, expected_labels in (
        ("", ["rising"]),
        ("--poll f", ["falling"]),
        ("--poll x", []),
    ):
        main(["top", warehouse.root, *options.split()])
        assert re.findall("rising|falling", capsys.readouterr().out) == expected_labels

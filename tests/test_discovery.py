"""Tests for signature discovery. All agents, authors and trailers are synthetic."""

from sector_uptake.plans import detection, discovery, discovery_sql
from sector_uptake.sources.inputs import Inputs
from tests.support import (
    ALFA_TRAILER,
    RULES,
    assert_same_rows,
    at,
    commit,
    rows,
    run_sql,
    write_tables,
)


def study(data_dir):
    """Write a dataset in which 20 repositories adopt Dara and 20 others adopt Alfa on 2025-03-10."""
    dara_repos, alfa_repos = (
        [f"{owner}/r{i}" for i in range(20)] for owner in ("d", "a")
    )
    first_uses = [
        (nwo, agent, at("2025-03-10"))
        for agent, repos in (("dara", dara_repos), ("alfa", alfa_repos))
        for nwo in repos
    ]
    first_uses += [(nwo, "dara", at("2025-09-01")) for nwo in dara_repos] + [
        (None, "dara", None),
        ("e/r", "elmo", None),
    ]
    commits = [
        commit("old", nwo, "2024-01-01", "Tidy up") for nwo in dara_repos + alfa_repos
    ]
    dara_message = "Tidy up\r\n\r\n \tVia DÄRA\r\nvia dÄra"
    commits += [
        commit("new", nwo, "2025-03-17", dara_message, "Dara[bot]")
        for nwo in dara_repos
    ] * 2
    commits += [
        commit("late", nwo, "2025-03-17T00:00:00.000001", "A moment too late")
        for nwo in dara_repos
    ]
    commits += [
        commit("few", nwo, "2025-03-10", "In nineteen") for nwo in dara_repos[1:] * 2
    ]
    commits += [
        commit("undated", dara_repos[0], None, "In nineteen", collected="2025-03-10")
    ]
    commits += [
        commit("signed", nwo, "2025-03-03", f"Fix\n{ALFA_TRAILER}")
        for nwo in alfa_repos
    ]
    commits += [commit("plain", f"p/r{i}", "2025-03-10", "Fix") for i in range(21)]
    opened_at = at("2025-03-10")
    pulls = [
        ("1", nwo, opened_at, None, f"[Dara] {nwo}", None, f"dara/{nwo}", opened_at)
        for nwo in dara_repos
    ]
    pulls += [
        ("1", f"p/r{i}", opened_at, None, "[dara]", "", "dara", opened_at)
        for i in range(20)
    ]
    return write_tables(
        data_dir,
        first_use=first_uses,
        repo_commits=commits,
        pull_requests=pulls,
        detection_rules=RULES,
    )


def test_patterns_near_first_use_are_proposed_as_valid_rules(
    spark, input_dir, output_dir, caplog
):
    candidates_df = discovery.signature_discovery_job(
        spark, study(input_dir), output_dir
    )
    assert rows(candidates_df) == [
        ("alfa", "commit", "message", ALFA_TRAILER.lower(), 20, 20, 1.0, True),
        ("dara", "commit", "author", "dara[bot]", 20, 20, 1.0, False),
        ("dara", "commit", "message", "via dÄra", 20, 20, 1.0, False),
        ("dara", "pull", "head_branch", "dara/", 20, 20, 1.0, False),
        ("dara", "pull", "title", "[dara]", 40, 20, 0.5, False),
    ]
    assert (
        caplog.text.count("neither a rule nor a proposal") == 1
        and "elmo has first uses" in caplog.text
    )

    trial_dirs = [output_dir / discovery.TRIAL_FOLDER, input_dir]
    assert len(Inputs(spark, input_dir).rules) == len(RULES)
    assert (
        len({rule.rule_id for rule in Inputs(spark, trial_dirs).rules})
        == len(RULES) + 4
    )
    assert (
        detection.detect_commits(spark, trial_dirs).filter("agent = 'dara'").count()
        == 20
    )


def test_result_matches_sql_when_patterns_exceed_broadcast_limit(
    spark, data_root, monkeypatch
):
    monkeypatch.setattr("sector_uptake.operators.joins.MAX_BROADCAST_ROWS", -1)
    expected = run_sql(data_root / "sf0.1", discovery_sql.SIGNATURE_DISCOVERY_JOB)
    assert set(expected["known"].to_pylist()) == {True, False}
    assert_same_rows(
        discovery.signature_discovery_job(spark, data_root / "sf0.1"), expected
    )

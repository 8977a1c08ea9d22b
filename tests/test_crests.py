"""Crest mapping and payload checks against plain-Python versions of the rules."""

import pyarrow.parquet as pq
import pytest

from matchcast import entrypoints
from tests.conftest import data_dir

FOLDERS = ("sf0.001", "odd")


def table(folder, name):
    return pq.read_table(f"{data_dir(folder)}/{name}.parquet").to_pylist()


def python_valid(url, content):
    if content is None:
        return False
    if url.endswith(".png"):
        return len(content) >= 1000
    if len(content) < 100:
        return False
    head = content[:1000].decode("utf-8", errors="ignore").lower()
    image = "<svg" in head or "<?xml" in head or b"\x89PNG" in content[:10]
    return image and not any(m in head for m in ("error", "404", "not found"))


def python_resolve(teams, entries):
    by_name = {e["name"]: e for e in entries}
    ordered = sorted(entries, key=lambda e: e["entry_id"])
    out = {}
    for t in teams:
        if t in by_name:
            out[t] = (by_name[t]["entry_id"], "exact")
            continue
        low = t.lower()
        for e in ordered:
            name = e["name"].lower()
            if low in name or name in low:
                out[t] = (e["entry_id"], "contains")
                break
    return out


def feed_teams(folder):
    rows = table(folder, "schedule_raw")
    return {r["home_team"] for r in rows} | {r["away_team"] for r in rows}


@pytest.mark.parametrize("folder", FOLDERS)
def test_resolve_and_unmapped_match_brute_force(spark, folder):
    expected = python_resolve(feed_teams(folder), table(folder, "crest_directory"))
    got = {r["team"]: (r["entry_id"], r["match_type"])
           for r in entrypoints.resolve_names(spark, data_dir(folder)).collect()}
    assert got == expected
    unmapped = {r["team"] for r in entrypoints.unmapped_names(spark, data_dir(folder)).collect()}
    assert unmapped == feed_teams(folder) - set(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_payload_validity_matches_brute_force(spark, folder):
    expected = {(r["url"], r["fetched_at"].replace(tzinfo=None)): python_valid(r["url"], r["content"])
                for r in table(folder, "crest_payloads")}
    rows = entrypoints.asset_validate(spark, data_dir(folder)).collect()
    got = {(r["url"], r["fetched_at"]): r["valid"] for r in rows}
    assert len(rows) == len(got)
    assert got == expected


def python_first_valid(primary, urls, valid):
    cands = ([primary] if primary is not None else []) + [u for u in (urls or []) if u != primary]
    for i, u in enumerate(cands):
        if u in valid:
            return u, i + 1
    return None, len(cands)


def valid_urls(folder):
    return {r["url"] for r in table(folder, "crest_payloads") if python_valid(r["url"], r["content"])}


@pytest.mark.parametrize("folder", FOLDERS)
def test_first_valid_source_matches_brute_force(spark, folder):
    valid = valid_urls(folder)
    primary = {e["name"]: e["url"] for e in table(folder, "crest_directory")}
    expected = {}
    for f in table(folder, "crest_fallbacks"):
        p = primary.get(f["name"])
        chosen, tried = python_first_valid(p, f["urls"], valid)
        expected[f["name"]] = (p, chosen, tried)
    got = {r["name"]: (r["primary_url"], r["chosen_url"], r["tried"])
           for r in entrypoints.first_valid_source(spark, data_dir(folder)).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_crest_refresh_matches_brute_force(spark, folder):
    valid = valid_urls(folder)
    entries = table(folder, "crest_directory")
    url_of = {e["entry_id"]: e["url"] for e in entries}
    resolved = python_resolve(feed_teams(folder), entries)
    fallbacks = {f["name"]: f["urls"] for f in table(folder, "crest_fallbacks")}
    expected = {}
    for t in feed_teams(folder):
        if t not in resolved:
            expected[t] = (None, None, "unmapped")
            continue
        p = url_of[resolved[t][0]]
        chosen, _ = python_first_valid(p, fallbacks.get(t), valid)
        expected[t] = (p, chosen, "downloaded" if chosen else "failed")
    got = {r["team"]: (r["primary_url"], r["chosen_url"], r["status"])
           for r in entrypoints.crest_refresh(spark, data_dir(folder)).collect()}
    assert got == expected

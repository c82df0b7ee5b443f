"""What the service answers, and the story of the camera catalog, against plain replays."""

import pytest

from roadflow.plans import cameras, traffic
from roadflow.schemas import CAMERA_OFFERS, CAMERAS, LINK_LINES, READINGS
from roadflow.sources import tables
from tests.compare import rows_of


def save(spark, folder, **rows):
    schemas = {"traffic_data": READINGS, "link_lines": LINK_LINES, "cctv_streams": CAMERAS, "camera_offers": CAMERA_OFFERS}
    for name, found in rows.items():
        spark.createDataFrame(found, schemas[name]).write.parquet(f"{folder}/{name}.parquet")


def test_every_endpoint_is_checked(spark, tmp_path):
    now = 1000.0
    readings = [("a", 1.0, 1, 990.0 + i) for i in range(60)] + [("a", None, 1, 5.0), ("b", None, 1, 5.0), (" c", 1.0, 1, None),
                                                             ("d", float("nan"), 1, 5.0)]
    save(spark, tmp_path, traffic_data=readings, link_lines=[(" a\r",), ("a",), ("b",), ("c",), ("d",), ("\u3000",)], cctv_streams=[])
    found = traffic.endpoint_check(spark, str(tmp_path), now)
    assert {tuple(r) for r in found.collect()} == {
        ("history", "a", "ok", 50), ("history", "b", "error", 1), ("history", "c", "not_found", 0), ("history", "d", "ok", 1),
        ("recent", "", "ok", 60), ("stats", "", "error", 4), ("cameras", "", "not_found", 0)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_endpoint_check_agrees_with_the_endpoints(spark, data_root, folder):
    where = f"{data_root}/{folder}"
    found = {(r.endpoint, r.argument): (r.status, r.row_count) for r in traffic.endpoint_check(spark, where).collect()}
    pages = {("recent", ""): traffic.recent_page(spark, where), ("stats", ""): traffic.link_stats(spark, where),
             ("cameras", ""): cameras.camera_list(spark, where)}
    for link in [key[1] for key in sorted(found) if key[0] == "history"][:6]:
        pages["history", link] = traffic.link_history(spark, where, link)
    for key, page in pages.items():
        rows = page.collect()
        bad = any(r[c] is None for r in rows for c in ("avg_speed", "travel_time", "timestamp", "avg_speed_mean") if c in page.columns)
        status = "error" if bad else "not_found" if not rows and key[0] in ("history", "cameras") else "ok"
        assert found[key] == (status, len(rows))


def test_missing_rows_can_be_an_error(spark, tmp_path):
    save(spark, tmp_path, traffic_data=[("a", 1.0, 1, 5.0)], cctv_streams=[])
    folder = str(tmp_path)
    assert traffic.link_history(spark, folder, "a", require_rows=True).count() == 1
    assert traffic.link_history(spark, folder, "b").count() == cameras.camera_list(spark, folder).count() == 0
    for ask in (lambda: traffic.link_history(spark, folder, "b", require_rows=True),
                lambda: cameras.camera_list(spark, folder, require_rows=True),
                lambda: cameras.camera_lookup(spark, folder, "1", require_rows=True)):
        with pytest.raises(LookupError):
            ask()


def replayed(stored, offers):
    """Each run's effects, by applying the runs one after another."""
    catalog = {r.id: (r.name, r.stream_url) for r in stored}
    out = []
    for run in sorted({r.batch_id for r in offers}):
        before, ids = dict(catalog), {}
        for r in sorted((r for r in offers if r.batch_id == run), key=lambda r: r.seq):
            ok = r.id is not None and len(r.id) <= 50 and r.name is not None and len(r.name) <= 100 and r.stream_url is not None
            ids.setdefault(r.id, []).append(ok)
            if ok:
                catalog.setdefault(r.id, (r.name, r.stream_url))
        for key, valid in ids.items():
            effect = "quarantined" if not any(valid) else "kept" if key in before else "inserted"
            out.append((run, key, effect, len(valid), valid.count(False), *catalog.get(key, (None, None))))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catalog_history_equals_a_replay(spark, data_root, tmp_path, folder):
    where, out = f"{data_root}/{folder}", str(tmp_path)
    offers = tables.camera_offers(spark, where).distinct().collect()
    want = replayed(tables.cameras(spark, where).collect(), offers)
    found = cameras.camera_catalog_history(spark, where, out)
    assert rows_of(found.collect()) == rows_of(want)
    assert spark.read.parquet(f"{out}/offer_quarantine").count() == sum(r[4] for r in want)


def test_a_second_seeding_keeps_the_quarantine(spark, tmp_path):
    url = "http://a/"
    save(spark, tmp_path / "one", cctv_streams=[], camera_offers=[(1, 0, None, "n", url, None), (1, 1, "7", "n", url, None)])
    save(spark, tmp_path / "two", cctv_streams=[], camera_offers=[(2, 0, "8", None, url, None)])
    out = str(tmp_path / "out")
    for folder in ("one", "one", "two"):
        catalog = cameras.seed_cameras(spark, str(tmp_path / folder), out)
    assert [r.id for r in catalog.collect()] == ["7"]
    assert sorted(r.batch_id for r in spark.read.parquet(f"{out}/offer_quarantine").collect()) == [1, 2]

"""Link list, request URLs and a polling sweep through a fake transport."""

import pytest

from roadflow.plans import collect, links

# Made-up key for the test; it must never show up in any output.
FAKE_KEY = "fake-key-123"


def fake_transport(url, timeout):
    """A pure function of the URL: XML with a speed derived from the link id."""
    assert FAKE_KEY in url and "{key}" not in url
    link = url.rstrip("/").rsplit("/", 1)[1]
    if link.endswith("0"):
        return None, None
    return 200, (f"<SpeedResult><row><prcs_spd>{len(link)}.5</prcs_spd>"
                 f"<prcs_trv_time>{int(link[-2:]) + 1}</prcs_trv_time></row></SpeedResult>")


def test_request_urls_need_a_key(spark, sf001):
    spark.conf.unset(links.API_KEY_CONF)
    with pytest.raises(links.MissingApiKey):
        links.request_urls(spark, sf001)


def test_link_poll_one_row_per_listed_link(spark, sf001):
    spark.conf.set(links.API_KEY_CONF, FAKE_KEY)
    try:
        listed = [r.link_id for r in links.request_urls(spark, sf001).collect()]
        landed = links.link_poll(spark, sf001, cycle_id=7, shards=3, transport=fake_transport)
        rows = landed.collect()
    finally:
        spark.conf.unset(links.API_KEY_CONF)
    assert sorted(r.link_id for r in rows) == sorted(listed)
    assert all(r.cycle_id == 7 for r in rows)
    assert all(FAKE_KEY not in (r.body or "") for r in rows)
    for r in rows:
        if r.link_id.endswith("0"):
            assert r.http_status is None and r.body is None
        else:
            assert r.http_status == 200

"""Parsing of landed responses, the search, the cheapest cut, and the batch ingest."""

import datetime as dt
import json
from decimal import ROUND_HALF_UP, Decimal

import pytest

from offerscope.schema import DECIMALS, SEARCH_DEFAULTS
from offerscope.sources import responses as resp

T0 = dt.datetime(2026, 2, 1, 10, 0, tzinfo=dt.timezone.utc)
DDL = "request_id bigint, side string, fetched_at timestamp, landed_at timestamp, body string"


def landed(spark, bodies):
    rows = [(i, "ask", T0, T0 + dt.timedelta(seconds=1), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, DDL)


def test_body_shapes(spark):
    # Made-up bodies: one offer with an unknown key, empty and missing arrays, an error page.
    bodies = ['{"offers":[{"id":1,"extra":7},{"id":2}]}', '{"offers":[]}', "{}", '{"offers":null}',
              "<html>502</html>", None]
    df = landed(spark, bodies)
    flat = resp.flatten_responses(df).orderBy("request_id", "seq").collect()
    assert [(r.request_id, r.seq, r.id, r.dph_total) for r in flat] == [(0, 0, 1, None), (0, 1, 2, None)]
    outcome = {r.request_id: (r.outcome, r.offers) for r in resp.classify_responses(df).collect()}
    assert outcome == {0: ("ok", 2), 1: ("empty", 0), 2: ("empty", 0), 3: ("empty", 0),
                       4: ("failed", 0), 5: ("failed", 0)}


def test_bad_values_become_null_and_payload_timestamp_ignored(spark):
    body = json.dumps({"offers": [{"id": 5, "dph_total": "n/a", "timestamp": "2020-01-01", "num_gpus": 1}]})
    rows = resp.project_offers(resp.flatten_responses(landed(spark, [body]))).collect()
    assert rows[0].dph_total is None and rows[0].id == 5 and rows[0].timestamp == T0.replace(tzinfo=None)


def offer(i, price, flops=1.0, **kw):
    """A made-up catalogue offer that passes the default search unless ``kw`` says otherwise."""
    o = {"id": i, "dph_total": price, "total_flops": flops, "gpu_name": "RTX 5090", "disk_space": 10.0,
         "duration": 30000.0, "rentable": True, "verified": True, "reliability2": 0.95, "resource_type": "gpu",
         "num_gpus": 1}
    o.update(kw)
    return o


def test_search_null_fails(spark):
    body = json.dumps({"offers": [offer(1, 0.3), offer(2, 0.3, verified=None), offer(3, 0.3, gpu_name="RTX 4090"),
                                  offer(4, 0.3, reliability2=0.9), {"id": 5}]})
    kept = resp.search_offers(resp.flatten_responses(landed(spark, [body])))
    assert sorted(r.id for r in kept.collect()) == [1, 4]


def test_cheapest_cut_with_copies(spark):
    body = json.dumps({"offers": [offer(1, 0.5), offer(2, None), offer(3, 0.2, 2.0), offer(4, 0.2, 1.0)]})
    df = landed(spark, [body])
    twice = df.unionByName(df)  # a repeated delivery
    kept = resp.cheapest_offers(resp.flatten_responses(twice), k=3)
    assert sorted((r.id, r.seq) for r in kept.collect()) == [(1, 0), (3, 2), (4, 3)]


def brute_force_ingest(rows, k=512):
    """Plain-Python statement of the ingest: parse, search, order, cut, round."""
    seen, out = set(), []
    num = (int, float)
    for request_id, side, fetched_at, _landed, body in rows:
        if request_id in seen:
            continue
        seen.add(request_id)
        try:
            doc = json.loads(body) if body is not None else None
        except ValueError:
            doc = None
        if not isinstance(doc, dict) or not isinstance(doc.get("offers"), list):
            continue
        passing = []
        for seq, o in enumerate(doc["offers"]):
            def val(key, kinds):
                v = o.get(key)
                return v if isinstance(v, kinds) and not isinstance(v, bool) else None
            ok = (o.get("gpu_name") in SEARCH_DEFAULTS["gpu_name"]
                  and (val("disk_space", num) or -1) >= SEARCH_DEFAULTS["disk_space"]
                  and (val("duration", num) or -1) >= SEARCH_DEFAULTS["duration"]
                  and o.get("rentable") is True and o.get("verified") is True
                  and (val("reliability2", num) if val("reliability2", num) is not None else -1)
                  >= SEARCH_DEFAULTS["reliability2"]
                  and o.get("resource_type") == SEARCH_DEFAULTS["resource_type"])
            if ok:
                passing.append((seq, o))

        def key(item):
            seq, o = item
            p, f = o.get("dph_total"), o.get("total_flops")
            p = p if isinstance(p, num) and not isinstance(p, bool) else None
            f = f if isinstance(f, num) and not isinstance(f, bool) else None
            return (p is None, p or 0.0, f is None, f or 0.0, seq)

        for seq, o in sorted(passing, key=key)[:k]:
            rec = {"request_id": request_id, "seq": seq}
            for c, d in DECIMALS.items():
                v = o.get(c)
                v = v if isinstance(v, num) and not isinstance(v, bool) else None
                rec[c] = None if v is None else float(
                    Decimal(float(v)).quantize(Decimal(1).scaleb(-d), rounding=ROUND_HALF_UP))
            rec["id"] = o.get("id") if isinstance(o.get("id"), int) and not isinstance(o.get("id"), bool) else None
            out.append(rec)
    return out


def test_ingest_matches_brute_force(spark, data_root):
    df = spark.read.parquet(f"{data_root}/odd/offer_responses.parquet")
    want = brute_force_ingest([tuple(r) for r in df.collect()])
    cols = ["request_id", "seq", "id", *DECIMALS]
    got = resp.ingest_responses(df).select(*cols).collect()
    norm = lambda rs: sorted(tuple(r[c] for c in cols) for r in rs)
    assert len(got) == len(want)
    assert norm(got) == norm([{c: w[c] for c in cols} for w in want])


def test_elements_that_are_no_objects_spoil_no_others(spark):
    # Made-up bodies: stray elements, text after the object, a second object, an array instead of an object.
    bodies = ['{"offers":[{"id":1},5,null,[2],{"id":3,"dph_total":"0.5"}]}', '{"offers":[{"id":1}]} x', '{"offers":[]},{"offers":[]}',
              '[{"offers":[{"id":1}]}]', '{"offers":{"id":1}}', "null", "", '{"offers":[{"id":1}']
    df = landed(spark, bodies)
    rows = resp.flatten_responses(df).orderBy("request_id", "seq").collect()
    assert [(r.request_id, r.seq, r.id, r.dph_total) for r in rows] == [(0, 0, 1, None), (0, 1, None, None), (0, 2, None, None), (0, 3, None, None), (0, 4, 3, None)]
    outcome = [(r.outcome, r.offers) for r in resp.classify_responses(df).orderBy("request_id").collect()]
    assert outcome == [("ok", 5), *[("failed", 0)] * 3, ("empty", 0), *[("failed", 0)] * 3]


def test_a_good_body_is_parsed_once(spark, data_root):
    responses = spark.read.parquet(f"{data_root}/odd/offer_responses.parquet")
    for df in (resp.search_offers(resp.flatten_responses(responses)), resp.classify_responses(responses)):
        lines = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
        assert sum("AS _bodies" in line for line in lines) == 1
        assert not [line for line in lines if "Filter" in line and "from_json" in line]

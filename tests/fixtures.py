"""Small hand-checkable offer histories built by the tests (all values made up)."""

import datetime as dt

from offerscope.schema import OFFER_COLUMNS

UTC = dt.timezone.utc

# Edge cases: two offers for one listing in a batch, a cheaper repeat in the
# same minute, a non-standard size, an ask without a bid, a null price, a
# bid-only size, sides straddling a minute, and an id that changes and returns.
EDGE_ROWS = """
ask,2026-02-01T10:00:00.100,0,11,1,100,1,0.30
ask,2026-02-01T10:00:00.100,1,12,1,100,1,0.35
ask,2026-02-01T10:00:00.100,2,21,1,200,1,0.40
ask,2026-02-01T10:00:00.100,3,31,2,300,1,0.70
ask,2026-02-01T10:00:00.100,4,22,1,200,2,0.72
ask,2026-02-01T10:00:00.100,5,41,3,400,6,2.40
bid,2026-02-01T10:00:00.104,0,11,1,100,1,0.20
bid,2026-02-01T10:00:00.104,1,21,1,200,1,0.45
bid,2026-02-01T10:00:00.104,2,22,1,200,2,0.60
ask,2026-02-01T10:00:40.000,0,11,1,100,1,0.25
ask,2026-02-01T10:05:00.020,0,13,1,100,1,0.32
ask,2026-02-01T10:05:00.020,1,31,2,300,1,0.70
ask,2026-02-01T10:05:00.020,2,21,1,200,1,
bid,2026-02-01T10:05:00.024,0,13,1,100,1,0.32
bid,2026-02-01T10:05:00.024,1,31,2,300,1,0.40
bid,2026-02-01T10:05:00.024,2,21,1,200,1,0.45
bid,2026-02-01T10:05:00.024,3,51,4,500,4,1.00
ask,2026-02-01T10:10:59.998,0,11,1,100,1,0.31
bid,2026-02-01T10:11:00.002,0,11,1,100,1,0.21
"""


def edge_snapshots(spark):
    """The edge rows as snapshot lines: one ask file and one bid file, lines in append order."""
    rows, line = [], {"ask": 1, "bid": 1}
    for text in EDGE_ROWS.strip().splitlines():
        side, ts, _seq, oid, host, machine, gpus, price = text.split(",")
        line[side] += 1
        stamp = dt.datetime.fromisoformat(ts).replace(tzinfo=UTC)
        rec = dict.fromkeys(OFFER_COLUMNS)
        rec.update(timestamp=stamp, id=int(oid), host_id=int(host), machine_id=int(machine),
                   num_gpus=int(gpus), dph_total=float(price) if price else None)
        name = f"c1/2026-02-01-{side}s.csv"
        rows.append((name, line[side], *[rec[c] for c in OFFER_COLUMNS]))
    schema = ("source_file string, line_no bigint, timestamp timestamp, id bigint, host_id bigint, "
              "machine_id bigint, dph_total double, min_bid double, num_gpus int, gpu_ram bigint, "
              "cpu_cores double, cpu_ram bigint, cpu_ghz double, disk_space double, disk_bw double, "
              "inet_up double, inet_down double, geolocation string, reliability2 double, pci_gen double, "
              "pcie_bw double")
    return spark.createDataFrame(rows, schema)

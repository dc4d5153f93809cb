from shoppulse.operators import alerts as A, logs as L
from tests.builders import at, body, logs


def ev(log_id, sec, uid, evid="coupon", mid="m1", item=1):
    return (log_id, at(sec), body(type="event", mid=mid, uid=uid, evid=evid, itemid=item))


def run(spark, rows):
    events = L.event_logs(logs(spark, rows))
    profiles = A.device_window_profiles(events)
    cands = A.candidate_windows(profiles).collect()
    alerts = A.coupon_alerts(events).collect()
    return profiles, cands, alerts


def test_three_accounts_alert_and_throttle(spark):
    _, cands, alerts = run(spark, [ev(1, 1, "a"), ev(2, 2, "b"), ev(3, 3, "c")])
    assert len(cands) == 60
    assert len(alerts) == 5
    a = max(alerts, key=lambda r: r.ts)
    assert a.uids == ["a", "b", "c"] and a.item_ids == ["1"]
    assert a.events == ["coupon", "coupon", "coupon"]
    assert all(r.ts % 60000 == 59999 or r.ts % 5000 == 4999 for r in alerts)


def test_click_vetoes(spark):
    _, cands, alerts = run(spark, [ev(1, 1, "a"), ev(2, 2, "b"), ev(3, 3, "c"),
                                   ev(4, 4, "d", evid="clickItem")])
    assert cands == [] and alerts == []


def test_click_later_leaves_two_windows(spark):
    _, cands, _ = run(spark, [ev(1, 1, "a"), ev(2, 2, "b"), ev(3, 3, "c"),
                              ev(4, 12, "d", evid="clickItem")])
    base = int(at(0).timestamp() * 1000)
    assert sorted(r.window_start + 300000 - base for r in cands) == [5000, 10000]


def test_two_accounts_twice_do_not_alert(spark):
    _, cands, _ = run(spark, [ev(1, 1, "a"), ev(2, 2, "a"), ev(3, 3, "b"), ev(4, 4, "b"),
                              ev(5, 5, "c", evid="addCart")])
    assert cands == []


def test_window_end_is_exclusive(spark):
    _, cands, _ = run(spark, [ev(1, 0, "a"), ev(2, 100, "b"), ev(3, 299, "c")])
    assert len(cands) == 1
    _, cands, _ = run(spark, [ev(1, 0, "a"), ev(2, 100, "b"), ev(3, 300, "c")])
    assert cands == []


def test_profiles_count_copies_once_and_skip_null_uids(spark):
    rows = [ev(1, 1, "a"), ev(1, 1, "a"), ev(2, 2, None), ev(3, 3, "", evid="addCart")]
    profiles, _, _ = run(spark, rows)
    p = [r for r in profiles.collect() if r.window_start == int(at(0).timestamp() * 1000)][0]
    assert (p.uids, p.event_count, p.clicked) == (["a"], 3, False)


def test_hot_device_matches_brute_force(spark):
    import random
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        evid = rnd.choice(["coupon"] * 6 + ["addCart", "clickItem"])
        rows.append(ev(i, rnd.uniform(0, 1800), str(rnd.randint(1, 6)), evid=evid,
                       mid=rnd.choice(["hot"] * 5 + ["m2"]), item=rnd.randint(1, 4)))
    _, cands, alerts = run(spark, rows)
    base = int(at(0).timestamp() * 1000)
    parsed = [(r[0], int(r[1].timestamp() * 1000), __import__("json").loads(r[2])) for r in rows]
    want = {}
    for mid in ["hot", "m2"]:
        for s in range((base - 300000) // 5000 * 5000, base + 1800000, 5000):
            inside = [p for _, t, p in parsed if p["mid"] == mid and s <= t < s + 300000]
            uids = {p["uid"] for p in inside if p["evid"] == "coupon"}
            if len(uids) >= 3 and not any(p["evid"] == "clickItem" for p in inside):
                want[(s, mid)] = sorted(uids)
    assert {(r.window_start, r.mid): r.uids for r in cands} == want
    kept = {}
    for (s, mid), u in want.items():
        aid = f"{mid}_{(s + 299999) // 60000}"
        if aid not in kept or kept[aid][0] < s:
            kept[aid] = (s, u)
    assert {r.alert_id: r.ts - 299999 for r in alerts} == {k: v[0] for k, v in kept.items()}

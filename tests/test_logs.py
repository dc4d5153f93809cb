import json


from shoppulse.operators import logs as L
from tests.builders import at, body, logs


def test_routing_and_stamping(spark):
    df = logs(spark, [
        (1, at(0), body(type="startup", mid="m1", ts=5)),
        (2, at(1), body(type="event", mid="m1", evid="coupon")),
        (3, at(2), body(type="Startup", mid="m1")),
        (4, at(3), body(mid="m1", ext={"a": [1, 2]})),
        (5, at(4), '{"type":"startup","mid":'),
        (5, at(4), '{"type":"startup","mid":'),
        (6, at(5), "[1, 2]"),
    ])
    got = {r.log_id: r for r in L.collect_logs(df).collect()}
    assert {k: v.topic for k, v in got.items()} == {
        1: "startup", 2: "event", 3: "event", 4: "event", 5: "rejected", 6: "rejected"}
    ms = int(at(0).timestamp() * 1000)
    assert json.loads(got[1].value) == {"type": "startup", "mid": "m1", "ts": ms}
    assert json.loads(got[4].value)["ext"] == {"a": [1, 2]}
    assert got[5].value is None
    assert got[1].log_date == "2025-06-10"


def test_launches_are_found_before_parsing(spark):
    df = logs(spark, [
        (1, at(0), body(type="startup", mid="m1")),
        (2, at(1), '{"type":"\\u0073tartup","mid":"m2"}'),
        (3, at(2), body(type="event", mid="m3", evid="startup")),
        (4, at(3), body(type="event", mid="m4")),
        (5, at(4), None),
    ])
    launches = L.startup_logs(df)
    assert sorted(r.mid for r in launches.collect()) == ["m1", "m2"]
    assert ", startup) OR Contains(body" in launches._jdf.queryExecution().executedPlan().toString()


def test_stamp_behind_white_space(spark):
    df = logs(spark, [(1, at(0), '{"mid":"m1"} \r\n\t'), (2, at(1), "{ }\n"), (3, at(2), '{"ext":{}}')])
    ms = [int(at(s).timestamp() * 1000) for s in range(3)]
    got = {r.log_id: r.value for r in L.collect_logs(df).collect()}
    assert got == {1: f'{{"mid":"m1","ts":{ms[0]}}}', 2: f'{{ "ts":{ms[1]}}}', 3: f'{{"ext":{{}},"ts":{ms[2]}}}'}


def test_rejects(spark):
    df = logs(spark, [
        (1, at(0), "{broken"),
        (2, at(1), body(type="startup")),
        (3, at(2), body(type="startup", mid=None)),
        (4, at(3), body(type="startup", mid=42)),
        (5, at(4), body(type="startup", mid="")),
        (6, at(5), body(type="startup", mid="m6")),
        (6, at(5), body(type="startup", mid="m6")),
    ])
    got = {r.log_id: r.reason for r in L.log_rejects(df).collect()}
    assert got == {1: "bad_json", 2: "no_mid", 3: "no_mid", 4: "no_mid", 5: "no_mid"}
    assert [r.log_id for r in L.startup_logs(df).collect()] == [6, 6]


def test_client_time_is_ignored(spark):
    df = logs(spark, [(1, at(0), body(type="startup", mid="m", ts=1))])
    row = L.startup_logs(df).first()
    assert row.ts == int(at(0).timestamp() * 1000)
    assert row.log_hour == "10"


def test_text_fields_kept_as_sent(spark):
    df = logs(spark, [(1, at(0), body(type="event", mid="m", uid="", evid="coupon",
                                      itemid=17, area="NORSI "))])
    ev = L.event_logs(df).first()
    assert (ev.uid, ev.itemid) == ("", "17")


def test_stamped_value_against_json_merge(spark, data_root):
    """Stamped values equal the body merged with the receive time, as JSON."""
    import os
    from tests.compare import duck, json_rows
    from shoppulse.plans import collection
    path = os.path.join(data_root, "odd")
    got = json_rows([tuple(r) for r in collection.collect_app_logs(spark, path).collect()], 3)
    sql = """
        SELECT DISTINCT log_id,
               CASE WHEN NOT json_valid(body) OR json_type(body::JSON) <> 'OBJECT' THEN 'rejected'
                    WHEN body::JSON->>'$.type' = 'startup' THEN 'startup' ELSE 'event' END,
               strftime(epoch_ms(epoch_ms(received_at)), '%Y-%m-%d'),
               CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN
                    json_merge_patch(body, json_object('ts', epoch_ms(received_at)))::VARCHAR END
        FROM app_logs"""
    want = json_rows(duck(path).execute(sql).fetchall(), 3)
    assert got == want


def test_stamp_keeps_bytes_and_replaces_client_time(spark):
    df = logs(spark, [(1, at(0), '{"a": 1.50, "b":[1,{"c":null}]} '),
                      (2, at(0), '{}'),
                      (3, at(0), '{"ts": "x", "z": {"ts": 1}}')])
    got = {r.log_id: r.value for r in L.collect_logs(df).collect()}
    ms = int(at(0).timestamp() * 1000)
    assert got[1] == '{"a": 1.50, "b":[1,{"c":null}],"ts":%d}' % ms
    assert got[2] == '{"ts":%d}' % ms
    assert json.loads(got[3]) == {"z": {"ts": 1}, "ts": ms}


def test_only_single_json_objects_are_accepted(spark):
    bad = ["", "  ", "{'type':'startup'}", '{"mid":"m"} x', '{"mid":"m"} {"mid":"n"}', '{"mid":"m"},{"mid":"n"}', "[1]", "null", "5",
           '{"type":"startup","mid":"m"}]', '{"mid":"m"}] more', '{"mid":"m"}]}', '{"mid":NaN}', '{"mid":"m","n":Infinity}',
           '{"mid":"m"', '{"mid":"m"},']
    good = ['{"mid":"m"}', ' {"mid":"} x"} ', "{}", '{"mid":"m","mid":"n","ts":5}']
    rows = L.collect_logs(logs(spark, [(i, at(i), text) for i, text in enumerate(bad + good)])).orderBy("log_id").collect()
    assert [r.topic for r in rows] == ["rejected"] * len(bad) + ["event"] * len(good)
    assert [json.loads(r.value)["ts"] for r in rows[len(bad):]] == [
        int(at(i).timestamp() * 1000) for i in range(len(bad), len(rows))]


def test_client_time_is_replaced_in_the_text(spark):
    texts = ['{"n":1e400,"ts": 5 ,"k":12345678901234567890123456789012345678901}', '{"ts":"a \\" b","v":"\\"ts\\":1"}',
             '{"v":"ts","ts":null}', '{"ts":{"a":1},"b":2}', '{"x":{"ts":1},"ts":2}']
    got = [r.value for r in L.collect_logs(logs(spark, [(i, at(0), t) for i, t in enumerate(texts)])).orderBy("log_id").collect()]
    ms = int(at(0).timestamp() * 1000)
    assert got[0] == '{"n":1e400,"ts":%d ,"k":12345678901234567890123456789012345678901}' % ms
    assert [json.loads(v) for v in got[1:]] == [{"ts": ms, "v": '"ts":1'}, {"v": "ts", "ts": ms}, {"ts": ms, "b": 2},
                                                {"x": {"ts": 1}, "ts": ms}]


def test_a_body_is_parsed_once(spark):
    df = L.startup_logs(logs(spark, [(1, at(0), body(type="startup", mid="m"))])).where("uid is not null and log_hour > '0'")
    assert df._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1

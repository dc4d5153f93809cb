from shoppulse.operators import sales as S

COLS = ("order_detail_id string, order_id string, user_id string, sku_id string, "
        "user_gender string, user_age int, user_level int, sku_price decimal(18,2), "
        "sku_name string, sku_tm_id string, dt string, sku_num bigint, province_id string")


def sale(i, name, gender="M", age=25, dt="2025-06-10"):
    return (f"d{i:03d}", "o", "u", "s", gender, age, 1, None, name, "t", dt, 1, "1")


def test_keyword_matching(spark):
    df = spark.createDataFrame([
        sale(1, "Red Rain Jacket"), sale(2, "red\tjacket  XL"), sale(3, "Reddish Jacket"),
        sale(4, None), sale(5, "Ｒed jacket"), sale(6, "Red Jacket", dt="2025-06-09")], COLS)
    ids = lambda kw: sorted(r.order_detail_id for r in S.keyword_matches(df, "2025-06-10", kw).collect())
    assert ids("jacket RED") == ["d001", "d002"]
    assert ids("  ") == ["d001", "d002", "d003", "d004", "d005"]
    assert ids("") == ids("\n")
    assert ids("rain") == ["d001"]


def test_facets_sum_to_total_and_age_bands(spark):
    df = spark.createDataFrame([sale(1, "a", age=19), sale(2, "a", age=20), sale(3, "a", age=30),
                                sale(4, "a", age=31), sale(5, "a", gender=None, age=None)], COLS)
    f = {(r.facet, r.name): r.value for r in S.search_facets(df).collect()}
    assert f[("total", "total")] == 5
    assert {k[1]: v for k, v in f.items() if k[0] == "age"} == {
        "under 20": 1, "20-30": 2, "over 30": 1, "unknown": 1}
    assert {k[1]: v for k, v in f.items() if k[0] == "gender"} == {"M": 4, "unknown": 1}
    shares = S.facet_shares(S.search_facets(df)).collect()
    assert abs(sum(r.pct for r in shares if r.facet == "age") - 100) < 1e-9


def test_total_row_without_matches(spark):
    df = spark.createDataFrame([], COLS)
    assert [(r.facet, r.value) for r in S.search_facets(df).collect()] == [("total", 0)]


def test_pages_do_not_overlap(spark):
    df = spark.createDataFrame([sale(i, "a") for i in range(1, 36)], COLS)
    pages = [[r.order_detail_id for r in S.page_of(df, p, 10).collect()] for p in range(1, 6)]
    flat = [x for p in pages for x in p]
    assert flat == sorted(f"d{i:03d}" for i in range(1, 36))
    assert [len(p) for p in pages] == [10, 10, 10, 5, 0]


def test_recommendations_read_the_head_of_each_list(spark):
    """One buyer has every product, so all are alike; the others have few, and many scores are equal."""
    products = [f"p{i:02d}" for i in range(60)]
    bought = {"all": set(products)} | {f"u{i}": {products[i * j % 60] for j in range(1, 2 + i % 4)} for i in range(1, 40)}
    df = spark.createDataFrame([(u, p) for u, own in bought.items() for p in own], "user_id string, sku_id string")
    buyers = {p: {u for u, own in bought.items() if p in own} for p in products}
    want = {}
    for user, own in bought.items():
        best = [min((-len(buyers[p] & buyers[h]) / len(buyers[p] | buyers[h]), h) for h in own) + (p,)
                for p in products if p not in own]
        want |= {(user, rank): (p, -less, h) for rank, (less, p, h) in
                 enumerate(sorted((less, p, h) for less, h, p in best)[:3], 1)}
    got = {(r.user_id, r["rank"]): (r.sku_id, r.score, r.because_of) for r in S.recommendations(df, 3).collect()}
    assert got == want
    few = S.recommendation_candidates(df, 3).where("user_id != 'all'").count()
    assert few <= sum(len(own) * (3 + len(own)) for user, own in bought.items() if user != "all")

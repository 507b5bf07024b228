from collections import defaultdict

from obsroll.llm.line_dedup import drop_boilerplate


def brute(rows, share, least):
    pages, carriers = defaultdict(set), defaultdict(set)
    bare = lambda line: " ".join(line.split())
    for _, text, source in rows:
        if text is not None:
            pages[source].add(text)
            for line in text.split("\n"):
                carriers[source, bare(line)].add(text)
    def keep(source, line):
        n = len(carriers[source, bare(line)])
        return not bare(line) or n < least or n <= share * len(pages[source])
    return {(i, None if t is None else "\n".join(x for x in t.split("\n") if keep(s, x))) for i, t, s in rows}


def test_equals_brute_force(spark):
    rows = []
    for i in range(120):
        source = [None, "a", "b"][i % 3]
        lines = [f"own {i}", "", "  menu   home ", "rare" if i % 40 == 0 else f"x {i}"]
        rows.append((i, "\n".join(lines if source != "b" or i % 2 else lines[:2]), source))
    rows += [(200 + i, "a copied page\nwith lines", "a") for i in range(50)]  # copies are one page
    rows += [(300, None, "a"), (301, "", "a"), (302, "menu home", "a"), (303, "menu home", "single"), (0, rows[0][1], None)]
    frame = spark.createDataFrame(rows, "doc_id int, text string, source string").selectExpr("*", "1 AS site", "2 AS lines")
    out = drop_boilerplate(frame, max_share=0.3, min_pages=5)
    assert out.columns == frame.columns
    got = out.collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.text) for r in got} == brute(rows, 0.3, 5)
    assert {r.text for r in got if r.doc_id >= 200 and r.doc_id < 250} == {"a copied page\nwith lines"}
    assert drop_boilerplate(frame.limit(0)).count() == 0


def test_frame_lines_of_few_pages_go_and_clean_lines_stay(spark):
    rows = []
    for i in range(400):
        lines = [f"own first {i}", f"own last {i}"]
        lines = ["Section header"] * (i % 12 == 0) + lines + ["Footer of a year"] * (i % 33 == 5)  # 34 and 12 pages
        lines.insert(1, "A common saying." if i % 67 == 7 else f"own middle {i}")  # 6 pages
        rows.append((i, "\n".join(lines), "large"))
    rows += [(1000 + i, f"Section header\nown {i}" if i < 4 else f"own {i}", "small") for i in range(40)]
    got = {r.doc_id: r.text.split("\n") for r in drop_boilerplate(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()}
    gone = {"Section header", "Footer of a year"}
    assert got == {i: [x for x in t.split("\n") if s == "small" or x not in gone] for i, t, s in rows}

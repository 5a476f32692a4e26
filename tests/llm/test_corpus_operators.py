"""The corpus operators against plain versions of the same rules, on small rows made up for the tests."""

import hashlib
import html
import os
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_known_languages
from kiln.llm import embedding_join
from kiln.llm.components import compare_within_groups
from kiln.llm.embedding_join import near_vectors
from kiln.llm.exact_dedup import exact_duplicates
from kiln.llm.html_text import extract_text, main_text
from kiln.llm.languages import identify_languages, learn_languages, viterbi
from kiln.llm.line_dedup import remove_repeated_lines
from kiln.llm.mixing import mix_sources, mixed_documents
from kiln.llm.ngram_join import forest_prefixes, jaccard_at_least, may_be_similar, near_duplicates
from kiln.llm.packing import pack_documents, packed_sequences, plan_packing
from kiln.llm.quality import resample
from kiln.llm.shingles import shingle_texts
from kiln.llm.url_filters import filter_urls, host_word_rule, site_rule

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, kept string"
WORDS = [f"w{i}" for i in range(400)]


def texts():
    draw = np.random.default_rng(3)
    base = [" ".join(draw.choice(WORDS, 60)) for _ in range(12)]
    changed = [t.replace(t.split()[30], "other", 1) for t in base[:6]]
    odd = [None, "", " \n\t", "...", "one", "a b", "a b", "a  b\n", "é" * 9000, "one <|endoftext|> two<|endoftext|><|endoftext|>\n<|endoftext", " ".join(draw.choice(WORDS, 30_000))]
    return base + changed + base[:3] + odd


@pytest.fixture(scope="module")
def docs(spark):
    """Near and exact copies, odd texts, a repeated row, a null id, and columns named like results."""
    rows = [(i, t, None, ["b", "a", None][i % 3], None, 1, "x") for i, t in enumerate(texts())]
    return spark.createDataFrame([*rows, rows[0], (None, "no id", None, "b", None, 1, "x")], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def classes(n, links):
    """The smallest member reachable from each of ``n`` nodes."""
    low = list(range(n))
    for _ in range(n):
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return low


def test_url_rules(spark):
    rules = [site_rule("block", "net/"), site_rule("allow", "example.net/en/"), host_word_rule("block", "free-bets")]
    cases = {
        "http://A.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net.org/en/": ("notexample.net.org", "/en/", None, "allow"),
        "x://net": ("net", "", None, "allow"), "x://free-bets.org#/": ("free-bets.org", "", None, "block"),
        "x://free-betsy.org/free-bets": ("free-betsy.org", "/free-bets", None, "allow"),
        "example.net/en/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "own") for u in [*cases, None]], "url string, verdict string")
    got = filter_urls(pages, rules).collect()
    assert len(got) == len(cases) + 1 and all((r.host, r.path, r.rule, r.verdict) == cases[r.url] for r in got)
    assert filter_urls(pages.limit(0), rules).count() == 0


def test_page_text(spark):
    article = "<h1>A &amp; B</h1><p>One <b>bold</b>word.<br>Two\n  lines.<p>Short.</p>"
    page = f"<html><head><title>T</title><script>var a='</p>'</script></head><body><nav><li>Menu</li></nav><div class='ad'>Buy</div>{{}}<footer>&copy;</footer>"
    want = "A & B One boldword. Two lines. Short."
    assert main_text(page.format(f"<article>{article}<aside>More</aside></article><div id='comments'><p>{'Nice! ' * 80}</p></div>")) == want
    assert main_text(page.format(f"<div><p>{'Long text. ' * 20}</p><p>End.</p></div><form>Name <input></form>")) == ("Long text. " * 20) + "End."
    long = " ".join(f"<p>{w} &lt;{i}&gt;</p>" for i, w in enumerate(WORDS * 20))
    assert main_text(f"<article>{long}</article>") == " ".join(html.unescape(re.sub("<[^>]+>", "", long)).split())
    pages = spark.createDataFrame([(1, None, None, "x"), (2, "u", "", "x"), (2, "u", "<nav>only", "x"), (None, "u", "<p>text &am", "x")], "page_id long, url string, html string, text string")
    assert [(r.text, r.n_chars) for r in extract_text(pages).collect()] == [("", 0), ("", 0), ("", 0), ("text &am", 8)]


def test_page_text_reads_attributes_by_name():
    long = "Long text. " * 20
    for tag in ("class='overflow-hidden'", "aria-hidden=false", "data-hidden='x'", "title='display: none'", "class='site has-sidebar'", "hidden=until-found"):
        for name in ("body", "div", "article"):
            assert main_text(f"<{name} {tag}><p>{long}<a href='/hidden-valley'>Valley</a></p></{name}>") == long + "Valley", (name, tag)
    for tag in ("hidden", "HIDDEN=''", "aria-hidden='true'", "style='color:red; display:none'", "class='wide sidebar'", "id=comments"):
        assert main_text(f"<div {tag}><p>{'Other. ' * 40}</p></div><p>{long}</p>") == long.strip(), tag
    assert main_text(f"<div class='page social'><main><p>{long}</p></main></div><p>{'Terms. ' * 30}</p>") == long.strip()
    assert main_text(f"<div class='page social'><p>{long}</p></div>") == long.strip()
    assert main_text(f"<div class='header'><h1>Site</h1></div><div class='page social'><h1>Title</h1><p>{long}</p></div><form>Terms</form>") == "Title " + long.strip()


def test_page_text_keeps_short_ends():
    long, pieces = "Long text. " * 20, ["Title", "By A. Writer", "1 May", "{}", "One.", "Two.", "Three.", "Four."]
    want = " ".join(pieces).format(long.strip())
    menu, end = "<div><ul><li>Home<li>News<li>About us<li>Contact</ul></div>", "<div><p>Terms</p><p>Privacy</p><p>Jobs</p><p>Press</p></div>"
    for form in ("<p>{}</p>", "<div>{}</div>", "{}<br>", "<p>{}", "<ul><li>{}</li></ul>"):
        page = "".join(form.format(p) for p in pieces).format(long)
        assert main_text(f"<body><div>{page}</div></body>") == want, form
        assert main_text(f"<body>{page}</body>") == want, form
        found = main_text(f"<body>{menu}<div class='text'>{page}</div>{end}</body>")
        assert found == want, form


def test_exact_copies(docs):
    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    bare = [re.sub(r"[\x20\x09-\x0D]", "", t) for _, t in rows]
    want = []
    for (i, _), b in zip(rows, bare):
        group = [r for r, x in zip(rows, bare) if x == b]
        keep = min(group, key=lambda r: (-len(r[1]), r[0] is None, r[0] or 0))[0]
        want.append((i, keep, len(group), hashlib.sha256(b.encode()).hexdigest()))
    got = exact_duplicates(docs, block=64).collect()  # long texts take several rounds of naming
    assert sorted(map(repr, want)) == sorted(repr((r.doc_id, r.keep_id, r.group_size, r.text_sha256)) for r in got)
    assert sum(r.kept for r in got) == len(set(bare))
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_near_copies(docs):
    rows = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).orderBy("doc_id").collect()
    words = [re.findall(r"\w+", (r.text or "").lower()) for r in rows]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in words]
    links = [(a, b) for a, b in combinations(range(len(sets)), 2) if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    low = classes(len(sets), links)
    got = near_duplicates(docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])).orderBy("doc_id").collect()
    assert [(r.class_id, r.n_links) for r in got] == [(low[i], sum(i in pair for pair in links)) for i in range(len(sets))]
    assert sum(r.kept for r in got) == len(set(low)) and len(links) > 8
    assert near_duplicates(docs).count() == docs.count() and near_duplicates(docs.limit(0)).count() == 0


def test_near_vectors(spark):
    draw = np.random.default_rng(5)
    base = draw.standard_normal((60, 16))
    near = base[:30] + draw.standard_normal((30, 16)) * draw.uniform(0, 0.5, (30, 1))
    rows = np.concatenate((base, near, near[:3], base[:5] * 7)).tolist()
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    unit = [np.array(v) / np.linalg.norm(v) for v in rows]
    links = [(a, b) for a, b in combinations(range(len(unit)), 2) if unit[a] @ unit[b] >= 0.95]
    low = classes(len(unit), links)
    table = spark.createDataFrame([(i, v, 0) for i, v in enumerate(rows + odd)], "vec_id long, embedding array<double>, kept int")
    got = near_vectors(table).orderBy("vec_id").collect()
    found = sum(r.n_links for r in got) / 2
    assert 0.98 * len(links) <= found <= len(links) and len(links) > 20
    assert all(r.component_id >= low[r.vec_id] for r in got[: len(low)])
    assert all((r.n_links, r.component_id, r.kept) == (0, r.vec_id, True) for r in got[len(low) :])
    assert near_vectors(table.limit(0)).count() == 0


def test_vectors_that_share_cells_by_chance_are_not_joined_up(spark, monkeypatch):
    draw = np.random.default_rng(8)
    base = draw.standard_normal((300, 16))
    rows = np.concatenate((base, base[:2] + 0.01)).tolist()
    table = spark.createDataFrame([(i, v) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    compared = []

    def count_members(members, *args, **options):
        compared.append(members.count())
        return compare_within_groups(members, *args, **options)

    monkeypatch.setattr(embedding_join, "compare_within_groups", count_members)
    got = near_vectors(table, scale=0.1).where("n_links > 0").orderBy("vec_id").collect()
    assert [(r.vec_id, r.n_links, r.component_id) for r in got] == [(0, 1, 0), (1, 1, 1), (300, 1, 0), (301, 1, 1)]
    assert compared == [4]


def test_languages(spark):
    draw = np.random.default_rng(2)
    kinds = {"en": ["the", "thing", "with", "what", "ship"], "de": ["der", "schau", "nicht", "zwei", "auch"], "ru": ["что", "это", "как", "для", "был"]}
    rows = [(i, " ".join(draw.choice(kinds[k], 20)), k) for i, k in enumerate(["en", "de", "ru"] * 20)]
    table = spark.createDataFrame([*rows, (90, None, "en"), (91, "the", None)], "doc_id long, text string, lang string")
    model = learn_languages(table)
    cases = ["the ship with the thing", "12 ... !", None, "", "это как", "What Thing With The Ship " * 3 + "der schau nicht auch zwei " * 9, "Ωμέγα"]
    new = spark.createDataFrame([(i, t) for i, t in enumerate(cases)], "doc_id long, text string")
    got = identify_languages(new, model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got[:6]] == ["en", "und", "und", "und", "ru", "de"] and got[6].lang_pred in kinds
    assert [s.lang for s in got[5].spans] == ["en", "de"] and 0.5 < got[5].score < 1 and got[1].score == 0
    assert learn_languages(table.limit(0)) is None and identify_languages(new, None).where("lang_pred != 'und'").count() == 0


def test_language_path_with_many_languages():
    best = np.repeat([5, 299, 130], 4)
    scores = np.where(np.arange(300) == best[:, None], 0.0, -9.0)
    assert viterbi(scores, np.array([8, 4]), 12.0).tolist() == best.tolist()


def test_unlabelled_documents_stay(spark):
    rows = [(0, "The ship", None), (1, "это", None), (2, None, None), (3, "", None), (4, "12 ... !", None), (5, "1\n船", None), (6, "é", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = keep_known_languages(spark, table, "")
    assert got.columns == table.columns and sorted(r.doc_id for r in got.collect()) == [0, 1, 5, 6]


def test_texts_of_one_template_are_told_apart_before_they_are_compared():
    """Made-up texts that share half of their words meet in many tries, but their signatures part them."""
    draw = np.random.default_rng(6)
    template = " ".join(draw.choice(WORDS, 150))
    some = [template + " " + " ".join(draw.choice(WORDS, 60)) for _ in range(150)]
    some += [t + " end" for t in some[:50]]
    hashes, bounds = shingle_texts(some, 5)
    keys, marks = forest_prefixes(hashes, bounds, 32, 7)
    meet = (keys[:, None] == keys[None]).any(2)
    maybe = may_be_similar([m.tobytes() for m in marks], 0.8)
    similar = jaccard_at_least(hashes, bounds, 0.8)
    for pairs in (meet, maybe, similar):
        np.fill_diagonal(pairs, False)
    assert (maybe | ~similar).all() and similar.sum() == 100
    assert (maybe & meet).sum() < 110 < 3000 < meet.sum()


def test_repeated_lines(spark):
    part = [" ".join(WORDS[i : i + 9]) for i in range(0, 60, 10)]
    rows = [
        (1, "\n".join(["first", *part, "end of one"])), (2, "\n".join(["second", part[0], "", *part[1:5], "end of two"])),
        (3, "\n".join([part[0], part[1], "short runs stay", part[3]])), (4, "\n".join(["x", *part[:3], "y", *part[:3]])), (5, None), (6, ""), (7, "\n\n"),
        (None, "\n".join(part)),
    ]
    table = spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id long, text string, n_removed int")
    got = {r.doc_id: (r.text, r.n_removed) for r in remove_repeated_lines(table).collect()}
    assert got[2] == ("second\n\nend of two", 5) and got[4] == ("x\ny", 6) and got[None] == ("", 6)
    assert all(got[i] == (t, 0) for i, t in rows if i in (1, 3, 5, 6, 7)) and len(got) == len(rows)
    assert remove_repeated_lines(table.limit(0)).count() == 0


def test_repeated_passages_within_lines(spark):
    draw = np.random.default_rng(8)
    fresh = lambda n: [f"{w}{draw.integers(1 << 40)}" for w in draw.choice(WORDS, n)]
    shared = [fresh(n) for n in (24, 25, 26, 40, 55)]
    rows = [[*fresh(30)] for _ in range(40)]
    for i, row in enumerate(rows[:30]):
        at = int(draw.integers(0, 30))
        row[at:at] = shared[i % 5]
    rows += [["ha"] * 60, rows[3][5:40] + rows[4][:31]]
    lines = [" ".join(w + "\n" * (draw.random() < 0.05) for w in row) for row in rows]
    seen: set = set()
    want = []
    for row in rows:
        gone = set()
        for i in range(len(row) - 24):
            run = tuple(row[i : i + 25])
            gone |= set(range(i, i + 25)) if run in seen else set()
            seen.add(run)
        want.append([w for i, w in enumerate(row) if i not in gone])
    got = remove_repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.text.split() for r in got] == want and sum(map(len, want)) < sum(map(len, rows)) - 800
    assert all((r.n_removed > 0) == (w != row) for r, w, row in zip(got, want, rows))


def test_repeated_passages_without_spaces(spark):
    """Texts of random Chinese characters, made up for the test."""
    draw = np.random.default_rng(4)
    fresh = lambda n: "".join(map(chr, draw.integers(0x4E00, 0x9FA5, n)))
    long, short = fresh(500) + "。", fresh(24)
    own = [fresh(30) for _ in range(6)]
    rows = [(0, own[0] + long), (1, own[1] + long + own[2]), (2, f"abc {long}\n{own[3]}"), (3, own[4] + short), (4, own[5] + short)]
    got = {r.doc_id: r.text for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == dict(rows) | {1: f"{own[1]} {own[2]}", 2: f"abc\n{own[3]}"}


def test_source_mix(docs, spark):
    assert mix_sources(docs.limit(0)).count() == 0
    rows = [(i, "word " * (i % 40), f"s{i % 7}" if i % 50 else None) for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(table).collect()
    assert len(got) == 3000 and all(r["size"] == r.doc_id % 40 and r.taken <= 3 * r["size"] for r in got)
    sizes = {r.source: r.source_size for r in got}
    targets = {r.source: r.target for r in got}
    assert abs(sum(targets.values()) - sum(sizes.values())) < 1e-3 and all(targets[s] <= 3 * sizes[s] for s in sizes)
    assert targets["s0"] == pytest.approx(5 * targets["s2"]) == pytest.approx(2.5 * targets["s1"])
    for source, target in targets.items():
        assert sum(r.taken for r in got if r.source == source) == pytest.approx(target, rel=0.03, abs=20)
    assert sorted(map(repr, got)) == sorted(map(repr, mix_sources(table.repartition(5)).collect()))
    mixed = mixed_documents(table)
    assert mixed.columns == table.columns and mixed.count() == sum(r.copies for r in got)


def test_packing_plan_is_valid_and_tight():
    draw = np.random.default_rng(1)
    for lengths in ([5], [100] * 7, [34, 66, 50, 50, 51], draw.integers(1, 101, 500), draw.integers(20, 60, 500)):
        sizes, n = np.unique(lengths, return_counts=True)
        held: dict[int, list] = {}
        for size, first, last, sequence, offset in plan_packing({int(s): int(c) for s, c in zip(sizes, n)}, 100):
            for k in range(last - first):
                held.setdefault(sequence + k, []).append((offset, size))
        assert sorted(s for some in held.values() for _, s in some) == sorted(lengths)
        for some in held.values():
            some.sort()
            assert [o for o, _ in some] == [sum(s for _, s in some[:i]) for i in range(len(some))] and sum(s for _, s in some) <= 100
        assert len(held) <= -(-sum(lengths) // 100) * 1.25 + 1


def test_packing_round_trip(docs, tokenizer):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(tokenizer).encode
    table = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    places = pack_documents(table, tokenizer).cache()
    whole = {r.sequence_id: r.ids for r in packed_sequences(table, places, tokenizer).collect()}
    pieces: dict[int, list] = {}
    for r in places.orderBy("doc_id", "piece").collect():
        ids = whole[r.sequence_id][r.offset : r.offset + r.length]
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes()) and r.start == len(pieces.get(r.doc_id, []))
        pieces.setdefault(r.doc_id, []).extend(ids)
    assert pieces == {r.doc_id: encode(r.text or "", add_special_tokens=False).ids + [0] for r in table.collect()}
    assert max(map(len, whole.values())) <= 2048 and pack_documents(docs.limit(0), tokenizer).count() == 0


def test_quality_sample(spark):
    draw = np.random.default_rng(4)
    good, bad = [" ".join(draw.choice(WORDS[:200], 50)) for _ in range(300)], ["!! ".join(draw.choice(WORDS[150:], 50)) for _ in range(100)]
    table = spark.createDataFrame([*enumerate(good + bad), (None, None), (7, "")], "doc_id long, text string")
    target = spark.range(0, 300, 2).withColumnRenamed("id", "doc_id")
    got = resample(table, target, 0.75).collect()
    kept = [r.doc_id for r in got if r.kept]
    assert len(got) == 402 and len(kept) == round(0.75 * 402) and sum((i or 0) >= 300 for i in kept) <= 3
    assert resample(table.limit(0), target, 0.5).count() == 0
    assert resample(table, target.limit(0), 0.5).agg(F.max(F.abs("log_weight"))).first()[0] == 0


ARTICLE = "<h1>Title of it</h1><p>" + "The article has many words here. " * 8 + "</p>"
ARTICLE_TEXT = "Title of it " + ("The article has many words here. " * 8).strip()


@pytest.mark.parametrize("page", [
    f"<body><form action=x><div>{ARTICLE}</div></form></body>",
    f"<body><form><article>{ARTICLE}</article></form><form><p>Log in here</p></form></body>",
    f"<body><header>The site</header><article><header>{ARTICLE.replace('<p>', '</header><p>', 1)}</article></body>",
    f"<body><div data-x=it's>{ARTICLE}</div></body>",
])
def test_pages_keep_an_article_in_a_form_or_behind_odd_markup(page):
    assert main_text(page) == ARTICLE_TEXT


def test_paragraphs_without_end_tags_take_linear_time():
    assert main_text("<body>" + "<p>Some words of text. " * 100_000).count("words") == 100_000


def test_a_long_run_of_blanks_has_tokens(spark, tokenizer):
    row = spark.createDataFrame([(1, "a" + " " * 2_000_000 + "b")], "doc_id long, text string")
    assert pack_documents(row, tokenizer).agg(F.sum("length")).first()[0] == 2_000_002

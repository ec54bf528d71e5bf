"""Text operators against brute-force versions, exact round trips and held-out accuracy on small made-up rows."""

import os
import random
import re
import zlib
from itertools import combinations as pairs_of

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import (
    decontamination,
    fingerprints,
    html_text,
    language_id,
    packing,
    pii,
    simhash,
    toxicity,
    url_filters,
)

WORDS = [a + b for a in "ba be bi bo da de di do ka ke ki ko ma me mi mo".split() for b in "ra re ri ro sa se si so".split()]
ODD = [None, "", "   ", "!?", "x", "x" * 3000, "é ü ñ", "a\tb\nc"]


def sentence(rng, n, words=WORDS):
    return " ".join(rng.choice(words) for _ in range(n))


def docs_of(spark, texts):
    """Documents with a column that clashes with names the operators use inside."""
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return ODD + [sentence(rng, rng.randint(1, 120)) for _ in range(60)]


def test_url_rules_match_a_plain_loop(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.example.net", "/en/x", "block"), ("org", "", "block")]
    urls = [None, "", "no scheme", "http://NET/", "http://x.net", "https://a.example.net/en/xyz?q#f", "http://b.example.net/en/",
            "http://example.org", "ftp://q.org/a//b", "http://notnet/", "http://a.example.net/EN/", "http://a.example.net/en/xyz"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    for row in url_filters.judge_urls(pages, table).collect():
        host, path = re.match(r"(?s)(?:.*?://([^/?#]*)([^?#]*))?", row.url or "").groups()
        host, path = (host or "").lower(), path or ""
        fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
        best = max(fits, key=lambda r: len(r[0] + r[1]), default=("", "", "allow"))
        assert (row.host, row.path, row.verdict) == (host, path, best[2]), row
    assert url_filters.judge_urls(pages, table.limit(0)).filter("verdict != 'allow' or rule is not null").count() == 0


def test_benchmark_overlap_matches_a_plain_search(spark, texts):
    rng = random.Random(2)
    items = [sentence(rng, n) for n in (3, 9, 10, 30, 30)] + [None, "", "..."]
    planted = [f"{sentence(rng, 20)} {items[3]} {sentence(rng, 5)}", items[4].upper().replace(" ", ", "), items[0], items[0] * 2,
               " ".join(items[4].split()[4:15]), " ".join(items[4].split()[4:13]), items[1] + " " + items[1]]
    docs = docs_of(spark, texts + planted)
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for block_chars in (decontamination.BLOCK_CHARS, 100):
        for row in decontamination.find_overlaps(docs, bench, block_chars=block_chars).collect():
            words, hit, found = decontamination.words_of(row.text), set(), set()
            for item_id, text in enumerate(items):
                own = decontamination.words_of(text)
                size = min(10, len(own))
                windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
                for i in range(len(words) - size + 1):
                    if tuple(words[i : i + size]) in windows:
                        hit.update(range(i, i + size))
                        found.add(str(item_id))
            assert (row.n_words, row.n_hit, {m.item_id for m in row.matches}) == (len(words), len(hit), found)
    longest = {m.item_id: m.n_words for m in decontamination.find_overlaps(docs, bench).filter(F.col("doc_id") == len(texts)).first().matches}
    assert longest["3"] == 30
    clean = decontamination.remove_contaminated(docs, bench)
    assert clean.columns == docs.columns and clean.count() < docs.count() and clean.filter("n_words != 'kept'").count() == 0
    assert decontamination.find_overlaps(docs, bench.limit(0)).filter("contaminated").count() == 0


def test_personal_data_equals_the_plain_patterns():
    rng = random.Random(3)
    # Made-up fragments that look like personal data or nearly so.
    parts = ["a.b@c.de", "x@y", "@", "a@b.c_d@e.fg", "1.2.3.4", "300.1.1.1", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111", "+1 (017) 555-7713",
             "4111-1111-1111-1112", "+", "+49 30", "0000.0.0.0255", "12", "é", " ", ".", "-", "DE89 3704 0044 0532 0130 00"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) + rng.choice(["", " ", ","]) for _ in range(rng.randint(0, 7)))
        spans = [s[:3] for s in pii.find_spans(text)]
        want = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        want += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) < 256 for x in m[0].split("."))]
        digits = lambda m: re.sub("[^0-9]", "", m[0])
        want += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 14 <= len(digits(m)) <= 19 and pii.luhn(digits(m))]
        want += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(digits(m)) <= 15]
        assert sorted(want) == sorted(s for s in spans if s[0] in pii.BASE_KINDS), text
    assert ("iban", 5, 27) in [s[:3] for s in pii.find_spans("IBAN DE89370400440532013000")]
    assert pii.find_spans(None) == pii.find_spans("") == []
    text = "write to a.b@c.de or +1 (017) 555-7713."
    assert pii.redact_text(text, pii.find_spans(text)) == "write to <email> or <phone>."


def test_near_duplicates_match_all_pairs(spark, texts):
    rng = random.Random(4)
    base = sentence(rng, 400).split()
    copies = []
    for _ in range(40):
        words = base[:]
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        copies.append(" ".join(words))
    docs = docs_of(spark, texts + copies)
    rows = {r.doc_id: r for r in simhash.group_near_duplicates(docs).collect()}
    root = {i: i for i in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in pairs_of(sorted(rows), 2):
        if ((rows[a].fingerprint ^ rows[b].fingerprint) & (2**64 - 1)).bit_count() <= 4:
            x, y = find(a), find(b)
            root[max(x, y)] = min(x, y)
    assert {i: r.component_id for i, r in rows.items()} == {i: find(i) for i in rows}
    assert simhash.simhash(None) == simhash.simhash(" ") == 0
    assert simhash.group_near_duplicates(docs.limit(0)).count() == 0


def test_masks_cover_every_pair_within_the_radius():
    rng, masks = random.Random(5), simhash.covering_masks(4)
    for _ in range(5000):
        apart = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(not apart & m for m in masks)


def test_long_runs_are_linked_like_short_ones(monkeypatch):
    rng = np.random.default_rng(11)
    prints = np.unique(rng.integers(0, 2**14, 900).astype(np.uint64) << np.uint64(7) | rng.integers(0, 2, 900).astype(np.uint64) << np.uint64(50))

    def groups(links):
        root = {p: p for p in prints.tolist()}

        def find(i):
            while root[i] != i:
                i = root[i]
            return i

        for a, b in ((x, y) for left, right in links for x, y in zip(left.tolist(), right.tolist(), strict=True)):
            x, y = find(a), find(b)
            root[max(x, y)] = min(x, y)
        return {p: find(p) for p in root}

    short = groups(simhash.link_run(prints, 0, 1))
    monkeypatch.setattr(simhash, "WIDE_RUN", 10)
    assert groups(simhash.link_run(prints, 0, 1)) == short and len(set(short.values())) > 1


def test_language_and_toxicity_on_held_out_texts():
    rng = random.Random(6)
    kinds = {"xx": WORDS[::2], "yy": [w[::-1] for w in WORDS[1::2]]}
    rows = [(sentence(rng, 30, kinds[k]), k) for k in kinds for _ in range(30)]
    model = language_id.fit_languages(rows)
    assert all(model.predict(sentence(rng, 8, kinds[k]))[0] == k for k in kinds for _ in range(20))
    assert [model.predict(t) for t in (None, "", "12 ?!")] == [("und", 0.0)] * 3
    assert language_id.fit_languages([]).predict("abc") == ("und", 0.0)
    # Made-up stand-ins for insults; the held-out ones carry endings that training lacks.
    rude = lambda end: " ".join([sentence(rng, 25), "zugzwax" + end, sentence(rng, 25)])
    train = [(rude(e), 1) for e in ("a", "e", "o", "an", "en", "on", "ar", "er") for _ in range(15)] + [(sentence(rng, 50), 0) for _ in range(150)]
    scorer = toxicity.fit_classifier(*zip(*train, strict=True))
    assert min(scorer.score(rude("ius")) for _ in range(20)) > 0.7 > 0.5 > max(scorer.score(sentence(rng, 50)) for _ in range(50))
    assert all(0 <= scorer.score(t) <= 0.5 for t in ODD)
    assert toxicity.fit_classifier([], []).score("x") < 0.01


def test_packing_keeps_every_token_once(spark, texts):
    path = packing.default_tokenizer()
    rng = random.Random(7)
    long = [sentence(rng, 3000), sentence(rng, 900), None, ""]
    docs = docs_of(spark, texts + long)
    rows = packing.pack_documents(docs, path).collect()
    tokenizer = packing.ChunkTokenizer(path)
    whole = {i: [*tokenizer._model.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts + long)}
    seen, windows = {i: 0 for i in whole}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == seen[r.doc_id] and r.doc_tokens == len(whole[r.doc_id])
        part = np.array(whole[r.doc_id][r.start : r.start + r.length], dtype="<u4")
        assert r.ids_crc32 == zlib.crc32(part.tobytes())
        seen[r.doc_id] += r.length
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert seen == {i: len(ids) for i, ids in whole.items()}
    for held in windows.values():
        ends = np.cumsum([0, *(n for _, n in sorted(held))])
        assert [o for o, _ in sorted(held)] == ends[:-1].tolist() and ends[-1] <= packing.WINDOW_TOKENS
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_fingerprints(spark, texts):
    signed = {t: fingerprints.signature(t) for t in texts}
    rng = random.Random(10)
    long = sentence(rng, 2000)
    edited = long[: len(long) * 2 // 3] + sentence(rng, 600)
    frame = spark.createDataFrame([(long, long), (long, edited), (long, sentence(rng, 2000)), (None, ""), ("a", "")], "a string, b string")
    signs = fingerprints.add_fingerprints(fingerprints.add_fingerprints(frame, "a", "a"), "b", "b")
    near = [r[0] for r in signs.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()]
    sets = fingerprints.phrases(long), fingerprints.phrases(edited)
    assert near[0] == near[3] == 1 and near[4] == 0 and near[1] > near[2] + 0.1
    assert abs(near[1] - len(sets[0] & sets[1]) / len(sets[0] | sets[1])) < 0.15
    assert all(len(s) == fingerprints.BINS * fingerprints.BIN_DIGITS for s in signed.values())


def test_main_text_of_pages():
    page = ('<html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body><nav><a href="/a">Menu</a></nav>'
            '<div class="ad">Buy this now and that for all of us in the town</div><article><h1>A &amp; B</h1><p><b>One\n two<br>three<p>Four.</p>'
            '<form><p>Your mail</p></form></article><div class="comments"><p>First!</p></div><footer>&copy; x</footer>')
    assert html_text.main_text(page) == "A & B\nOne two three\nFour."
    plain = f"<body><ul><li><a href=x>Home page</a></li></ul><p>{'the cat is on the mat and ' * 5}</p><p>Short one.</p><p>{'it was in the house for a day ' * 4}</p>"
    assert html_text.main_text(plain).split("\n")[1] == "Short one." and "Home" not in html_text.main_text(plain)
    assert [html_text.main_text(p) for p in (None, "", "<", "<p", "<!-- x")] == ["", "", "", "", ""]


@pytest.mark.parametrize("prose", [
    "The ferry left the harbour late because thick fog had settled over every island, and nobody aboard knew when it would lift again.",
    "Die Fähre verließ den Hafen spät, weil dichter Nebel über allen Inseln lag und niemand an Bord wusste, wann er sich wieder heben würde.",
    "Le ferry quitta tard le port parce qu'un brouillard épais couvrait toutes les îles et que personne à bord ne savait quand il se lèverait.",
    "El barco salió tarde del puerto porque una niebla espesa cubría todas las islas y nadie a bordo sabía cuándo volvería a levantarse.",
    "Prom opuścił port późno, ponieważ gęsta mgła leżała nad wszystkimi wyspami i nikt na pokładzie nie wiedział, kiedy wreszcie znowu się podniesie.",
    "濃い霧がすべての島を覆っていたため、フェリーは遅れて港を出た。船上の誰も、霧がいつ晴れるのか知らなかった。",
])
def test_main_text_without_an_article_element(prose):
    menu = '<nav><a href="/">Start</a></nav><ul><li><a href="/a">Alpha</a><li><a href="/b">Beta</a></ul>'
    page = f"<body>{menu}<div><h1>Fog</h1><p>{prose}</p><p>Later.</p><p>End.</p></div><footer>Imprint</footer></body>"
    assert html_text.main_text(page) == f"Fog\n{prose}\nLater.\nEnd."
    assert html_text.main_text(f"<body>{menu}<div><h1>Fog</h1><p>Later.</p></div><footer>Imprint</footer>") == "Fog\nLater."


def test_names_inside_an_article_drop_no_text():
    parts = {
        '<h2 id="search">Search</h2>': "Search", '<h2 id="related-work">Related work</h2>': "Related work",
        '<header class="entry-header"><h1>Title</h1></header>': "Title", '<p class="notice-period">Three months.</p>': "Three months.",
        '<p class="share">Share</p>': "", '<div class="share-buttons">Post</div>': "", '<div class="comments"><h3>Replies</h3></div>': "",
    }
    for part, text in parts.items():
        kept = html_text.main_text(f"<body><nav>Menu</nav><article><p>Body.</p>{part}<p>End.</p></article></body>")
        assert kept.split("\n") == ["Body.", *filter(None, [text]), "End."], part


def test_neighbouring_account_numbers_are_both_found():
    # Account numbers from public examples of the format.
    numbers = ["DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "FR1420041010050500013M02606"]
    text = "IBAN " + " ".join(numbers) + " AND MORE"
    spans = [text[start:end] for kind, start, end, _ in pii.find_spans(text) if kind == "iban"]
    assert spans == numbers


def test_number_signs_are_no_letters():
    model = language_id.LanguageModel(["en"], [{} for _ in range(language_id.LONGEST_NGRAM + 1)])
    assert [model.predict(t)[0] for t in ("½", "²³ ①", None, "½ a", "x²")] == ["und", "und", "und", "en", "en"]


def test_clashing_columns_survive_decontamination(spark):
    docs = spark.createDataFrame([(1, "x y", 5, "a", "b")], "doc_id long, text string, n_hit long, _row string, found string")
    items = spark.createDataFrame([(1, "q r s")], "item_id long, text string")
    assert [tuple(r) for r in decontamination.remove_contaminated(docs, items).collect()] == [(1, "x y", 5, "a", "b")]
    assert decontamination.find_overlaps(docs, items).first().found == "b"


def test_main_text_after_inline_boilerplate():
    for aside in ('<span class="share">Share <span>it</span> now</span>', '<a class="comments" href="#c">3 comments</a>', '<p><span class="share">Share'):
        assert html_text.main_text(f"<article><h1>T</h1>{aside}<p>Body</p>tail</article>") == "T\nBody\ntail"
    assert html_text.main_text('<article><p>One <i class="ad">buy</i> two</p></article>') == "One\ntwo"


def test_main_text_inside_marked_wrappers():
    for wrapper in ('class="content has-sidebar"', 'id="page" class="with-nav"', 'class="sidebar-layout"', "class=no-ads"):
        page = f"<body><div {wrapper}><div class=menu>Menu</div><article><h1>T</h1><p>Body</p></article><div class=sidebar>Side</div></div>"
        assert html_text.main_text(page) == "T\nBody"
    assert html_text.main_text('<div class="page has-sidebar"><p>Body</p></div>') == "Body"
    for aside in ("<aside>", "<form>", '<div class="comments">'):
        assert html_text.main_text(f"<article>Body</article>{aside}<article>Other</article>") == "Body"


def test_main_text_keeps_figures_formulas_and_text_after_icons():
    page = ('<article><p>Area <math><mi>a</mi><mo>=</mo><msup><mi>r</mi><mn>2</mn></msup></math> holds.</p><figure><table><tr><td>Cell</table>'
            '<figcaption>Caption</figcaption></figure><object data="a/b"><param name=x>Fallback</object>'
            '<p><svg class="i" href="a/b"/>After <svg><path d="M0"/><text>icon</text></svg>icons</p></article>')
    assert html_text.main_text(page) == "Area a=r2 holds.\nCell\nCaption\nFallback\nAfter icons"


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(5)
    a, b, c, d = (sentence(rng, 40) for _ in range(4))
    rows = [(3, a), (1, a), (1, a), (None, a), (None, b), (None, b), (None, c), (7, d), (7, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([(1, a), (None, b), (None, c), (7, d)], key=repr)


def test_jobs_run_on_every_stored_row(spark, odd_dir):
    n = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).count()
    for job in (pii.document_pii, toxicity.document_toxicity, language_id.document_languages, decontamination.benchmark_overlaps):
        assert job(spark, odd_dir).count() == n

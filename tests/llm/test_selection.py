"""Sharding, quality rules, the quality classifier and page text."""

import random
import re
import time
from collections import Counter, defaultdict

from corpus_pipeline import apply_quality_rules
from tidemark.llm.html_text import extract_text, main_text
from tidemark.llm.quality import fit, score_quality, words_and_shapes
from tidemark.llm.rules import apply_rules
from tidemark.llm.sharding import interleave

from .conftest import prose


def test_shards_are_even_and_hold_the_mixture(spark):
    rows = [(i, "large" if i % 3 else f"small{i % 7}") for i in range(1000)]
    done = interleave(spark.createDataFrame(rows, "doc_id long, source string"), 8).collect()
    shards = defaultdict(list)
    for row in done:
        shards[row.shard].append(row)
    assert sorted(len(s) for s in shards.values()) == [125] * 8
    for own in shards.values():
        assert sorted(r.slot for r in own) == list(range(125))
        assert abs(sum(r.source == "large" for r in own) - 666 / 8) <= 2


def test_shards_of_odd_rows(odd_documents, no_documents, odd_rows):
    done = interleave(odd_documents, 4).collect()
    assert len(done) == len(odd_rows)
    counts = Counter(r.shard for r in done)
    assert max(counts.values()) - min(counts.values()) <= 1
    assert interleave(no_documents, 4).count() == 0


def figures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    places = defaultdict(list)
    for i in range(len(words) - 7):
        places[tuple(words[i : i + 8])].append(i)
    repeated = {j for own in places.values() if len(own) > 1 for i in own for j in range(i, i + 8)}
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_rule_figures_equal_a_plain_count(spark, odd_documents, no_documents):
    rnd = random.Random(2)
    texts = [" ".join(rnd.choice("ab#") for _ in range(rnd.randint(0, 60))).replace("# a", "\n") for _ in range(200)]
    drawn = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'h' as source")
    for table in (drawn, odd_documents):
        for row in apply_rules(table).collect():
            found = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
            assert found == figures(row.text)
            assert row.base_failed == (found[0] < 20 or 100 * found[4] > 30 * found[0])
    assert apply_rules(no_documents).count() == 0


def test_documents_of_boilerplate_go_and_copies_stay(spark):
    footer = "\n".join(prose(500 + i, 12).replace("\n", " ") for i in range(6))
    rows = [(i, prose(i, 60), "a") for i in range(40)]
    rows += [(100 + i, f"{footer}\nnumber {i} of the list", "a") for i in range(40)]
    rows += [(200 + i, prose(999, 60), "a") for i in range(40)]
    kept = {r.doc_id for r in apply_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("kept").collect()}
    assert kept == {*range(40), 100, *range(200, 240)}


def test_lines_of_few_texts_in_a_large_host_are_boilerplate(spark):
    menu = "Home | News | Weather | Sport | About us"
    rows = [(i, prose(i, 40) + (f"\n{menu}\nend" if i % 6 == 5 else ""), "a") for i in range(150)]
    copies = prose(900, 60).split("\n")
    rows += [(200 + i, "\n".join([*copies, f"copy {i}"]), "a") for i in range(25)]
    done = {r.doc_id: r for r in apply_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert {i for i in range(150) if done[i].boilerplate_words == 11} == {*range(11, 150, 6)}
    assert {i for i, r in done.items() if r.kept} == {*range(150), 200}


def test_pipeline_passes_on_texts_without_boilerplate_lines(spark):
    texts = {i: f"{prose(i, 30)}\n\nSign in  or REGISTER {'' if i % 2 else ' '}\n{prose(100 + i, 30)}" for i in range(24)}
    rows = [(i, t, "a", len(t)) for i, t in texts.items()] + [(3, prose(77, 30), "a", 0), (None, texts[5], "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    done = sorted((str(r.doc_id), r.text, r.n_chars) for r in apply_quality_rules(spark, docs, "").collect())
    plain = [(k, t if k == 0 else re.sub(r"Sign in .*\n", "", t)) for k, t, *_ in rows]
    assert done == sorted((str(k), t, len(t)) for k, t in plain)


def test_classifier_tells_held_out_rows(spark, odd_documents, no_documents):
    def poor(i):
        text = prose(i, 80)
        return [text.upper().replace(" ", "!! "), re.sub(r"(\w+)", r"\1$$$", text), " ".join([text.split()[0]] * 50)][i % 3]

    rows = [(*map(list, words_and_shapes(prose(i, 80) if i % 2 else poor(i))), i % 2) for i in range(400)]
    model = fit(rows)
    held_out = [(prose(i, 80) if i % 2 else poor(i), i % 2) for i in range(1000, 1100)]
    scored = score_quality(spark.createDataFrame(held_out, "text string, good int"), model).collect()
    assert sum(r.predicted == r.good for r in scored) >= 97
    odd = score_quality(odd_documents, model).collect()
    assert all(0 <= r.score <= 1 for r in odd) and len({r.score for r in odd if not r.text}) == 1
    assert score_quality(no_documents, model).count() == 0
    assert fit([]).score("any text") == 0.5


def test_main_text_leaves_out_what_is_around_it(spark):
    body = "It was said to us that the end of the road is not far from here, and all of the people in the town had known it for a long time."
    page = f"""<html><head><title>T</title><style>p{{}}</style></head><body><header><h2>Site</h2></header>
    <nav><a href="/">Home</a><a href="/b">The news of the day</a></nav><div class="cookie-notice">We use cookies as it is the way of the web.</div>
    <article><h1>The&nbsp;road</h1><p>{body}<p>Short&amp;sweet   <b>end</b>.</article><aside>{body}</aside>
    <section id="comments"><p>{body} I like it.</p></section><form><label>Name</label></form><script>var a="<p>no</p>"</script><footer>&copy; all</footer>"""
    assert main_text(page) == f"The road\n{body}\nShort&sweet end."
    rows = [(1, page), (1, page), (2, None), (3, ""), (None, "<p>unclosed <b>text"), (4, "<" * 5000)]
    done = extract_text(spark.createDataFrame(rows, "page_id long, html string")).collect()
    assert [r.text for r in done[:5]] == [main_text(page), main_text(page), "", "", "unclosed text"]


RUSSIAN = "Вчера в городе открылся новый мост через реку, который строили почти десять лет. Жители района давно ждали этого дня, потому что раньше им приходилось ездить в объезд. Теперь дорога до центра занимает всего пятнадцать минут, говорит мэр."
ITALIAN = "Ieri sera il consiglio comunale ha approvato la nuova legge sui trasporti pubblici, dopo una discussione durata molte ore. Secondo gli esperti cambierà molto per chi viaggia ogni giorno tra casa e ufficio."
CHINESE = "昨天，这座城市的新大桥正式通车。当地居民等待这一天已经将近十年了。以前他们每天都要绕很远的路才能到达市中心，现在只需要十五分钟。市长说，这座桥将改变整个地区的生活。"


def test_pages_in_other_languages_keep_their_text():
    # Made-up news in languages without a word list.
    for text in (RUSSIAN, ITALIAN, CHINESE):
        page = f"<div><ul><li><a href=/>{text[:9]}</a></ul></div><div class=x><div>{text}</div><div>{text[::-1]}.</div></div><footer>{text}</footer>"
        assert main_text(page) == f"{text}\n{text[::-1]}."


def test_missing_end_tags_lose_no_text():
    body = prose(50, 60).replace("\n", " ")
    for start in ("<html><head><title>T</title><meta charset=utf-8><body>", "<head><style>p{}</style><p>", "<title>T<body>", "<button>Go<p>", "<select><option>a<option>b</select>"):
        assert main_text(f"{start}<article><p>{body}") == body


def test_names_that_say_what_is_missing_hide_nothing():
    body = prose(51, 60).replace("\n", " ")
    assert main_text(f'<div class="main no-sidebar"><p>{body}</p><div class="sidebar-left">{body}</div></div>') == body


def test_linked_text_of_an_article_stays():
    body = prose(52, 60).replace("\n", " ")
    page = f"<article><p>{body}</p><p><a href=/x>The full report of the council</a>.</p><p>{body}</p><ul><li><a href=/1>More</a></ul></article>"
    assert main_text(page) == f"{body}\nThe full report of the council.\n{body}"


def test_broken_tags_take_linear_time():
    body = prose(53, 60).replace("\n", " ")
    for broken in ('<a ' + '"\'' * 50_000, '<a "' * 50_000, "<a x='" * 50_001 + ">", "<" * 200_000, "<script>" * 30_000, "<!--" * 50_000, "<![CDATA[" * 30_000, "<title>" * 30_000 + "<p>", "</" * 100_000):
        start = time.process_time()
        main_text(f"<p>{body}</p>{broken}")
        assert time.process_time() - start < 1, broken[:20]

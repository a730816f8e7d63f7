"""Main text of pages in many languages, in page-wide forms and with broken tags."""

import time

import pytest

from arremate.llm.html_text import main_text, with_main_text

# The pages are made up for these tests.
ARTICLES = {
    "English": ["The stone of the river is in the light and it is by the market where we were with them on that day."],
    "Russian": ["Река берёт начало в горах и течёт через весь город. Весной вода поднимается, и мосты закрывают на несколько дней.",
                "Летом здесь тихо."],
    "Chinese": ["这条河发源于北方的山区，流经整个城市，最后进入大海。每年春天水位上升，桥梁会关闭几天。", "夏天这里很安静。"],
    "Arabic": ["ينبع النهر من الجبال الشمالية ويمر عبر المدينة كلها قبل أن يصل إلى البحر. في الربيع يرتفع منسوب المياه وتغلق الجسور.",
               "الصيف هادئ هنا."],
    "Finnish": ["Joki saa alkunsa pohjoisen vuorilta ja virtaa koko kaupungin halki. Keväällä vesi nousee korkealle."],
    "short": ["The bridge over the river was closed on Monday."],
}


def page(paragraphs, before="", after=""):
    body = "".join(f"<div>{p}</div>" for p in paragraphs)
    return (f"<html><body>{before}<div class='menu'><a href='/'>Home</a> <a href='/a'>About</a></div><div>{body}</div>"
            f"<footer><a href='/terms'>Terms</a> 2024</footer>{after}</body></html>")


@pytest.mark.parametrize("language", ARTICLES)
def test_languages(language):
    text = ARTICLES[language]
    assert main_text(page(text)) == " ".join(text)
    assert main_text(page(text, "<form id='all' method=post><input type=hidden name=state>", "</form>")) == " ".join(text)


def test_forms_to_fill_in_are_left_out():
    text = ARTICLES["English"][0]
    form = "<form><p>Your name and the day on which we are to call you.</p><input name=n><button>Send</button></form>"
    assert main_text(f"<body><p>{text}</p>{form}</body>") == text


def test_broken_tags():
    text = ARTICLES["English"][0]
    assert main_text(f"<body><p title=it's>{text}</p><p class=\"x\" data-a='>'>{text}</p></body>") == f"{text} {text}"
    assert main_text(f"<body><svg viewBox='0 0 1 1'/><p>{text}</p></body") == text
    assert main_text(f"<p>{text} &#{'9' * 5000};</p>") == f"{text} �"


@pytest.mark.parametrize("piece", ["<p ", "<script ", "</script", "<a href=\"x ", "<a b='", "<div></p>", "<!-- ", "<svg "])
def test_time_grows_with_the_page(piece):
    start = time.perf_counter()
    main_text(piece * 50_000)
    assert time.perf_counter() - start < 5


def test_every_row_is_kept(spark):
    text = ARTICLES["Chinese"][0]
    pages = spark.createDataFrame([(1, None, "old"), (2, "", "old"), (3, f"<p>{text}", "old"), (3, f"<p>{text}", "old")],
                                  "page_id int, html string, text string")
    assert sorted(map(tuple, with_main_text(pages).select("page_id", "text").collect())) == [
        (1, ""), (2, ""), (3, text), (3, text)]
    assert with_main_text(pages.limit(0)).count() == 0

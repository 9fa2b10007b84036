"""Articles inside forms and menus, and deeply nested pages; all made up for the tests."""

import time

from forkrank.llm.html_text import main_text

TEXT = " ".join(["Some words of a sentence that is long enough for an article."] * 5)


def test_a_form_around_the_page_is_no_clutter():
    page = f"<body><form id='all'><div><h1>Title</h1><p>{TEXT}</p><p>{TEXT}</p></div></form></body>"
    assert main_text(page) == f"Title\n\n{TEXT}\n\n{TEXT}"


def test_an_article_ends_an_open_menu():
    assert main_text(f"<body><nav><a>Home</a><article><h1>Title</h1><p>{TEXT}</p></article>") == f"Title\n\n{TEXT}"


def test_small_forms_and_cards_in_asides_stay_out():
    page = f"<body><article><h1>Title</h1><p>{TEXT}</p></article><form><p>Sign up</p></form><aside><article><p>{TEXT}</p></article></aside>"
    assert main_text(page) == f"Title\n\n{TEXT}"
    assert main_text(f"<body><aside><article><p>{TEXT}</p></article></aside><p>{TEXT} End.</p>") == f"{TEXT} End."


def test_time_grows_in_proportion_to_nesting():
    def seconds(depth):
        start = time.process_time()
        assert main_text("<div>a" * depth)
        return time.process_time() - start
    seconds(1000)
    assert seconds(16000) < 12 * max(seconds(4000), 0.05)

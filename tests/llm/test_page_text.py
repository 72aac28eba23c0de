"""Main text of pages with everyday markup.  All pages are made up for the tests."""

import pytest

from ledgerlens.llm import page_text

BODY = "The council met on Monday and agreed to repair the old bridge before winter."
PAGES = {
    "utility classes": ('<article class="overflow-hidden md:hidden-scroll"><p>Kept.</p></article>', "Kept."),
    "self-closed drawing": ('<article><p>One <svg class="i"/> two.</p><svg viewBox="0 0 1 1"><text>x</text></svg><p>Three.</p></article>',
                            "One two. Three."),
    "self-closed without attributes": ("<article>One <svg/>two <iframe src='a' /> three</article>", "One two three"),
    "slash in a value": ("<article>One<script src=/js/>var gone = 1;</script> two</article>", "One two"),
    "hidden in an address": ('<article><p>See <a href="/hidden-gems/">the best places</a> nearby.</p></article>',
                             "See the best places nearby."),
    "related work": ('<article><p>Intro.</p><section class="related-work"><p>Earlier studies.</p></section></article>',
                     "Intro. Earlier studies."),
    "share price": ('<article><p>Intro.</p><div id="share-price">It fell by 3%.</div></article>', "Intro. It fell by 3%."),
    "hidden attribute": ("<article><p>Kept.</p><div hidden>Gone.</div><p HIDDEN=''>Gone.</p></article>", "Kept."),
    "hidden by style": ('<article><p>Kept.</p><div style="color:red; display : none">Gone.</div></article>', "Kept."),
    "hidden from readers": ('<article>Kept <span aria-hidden="true">gone</span><span aria-hidden="false">too</span></article>', "Kept too"),
    "related posts": (f'<article><p>{BODY}</p><div class="related-posts"><a href="/a">Other story</a></div></article>', BODY),
    "share buttons": (f'<article><div class="social-share"><a href="#">Tweet</a></div><p>{BODY}</p></article>', BODY),
    "camel case": (f'<div id="siteFooter">Gone</div><article>{BODY}<div class="adBanner">Buy now</div></article>', BODY),
    "reader comments": (f'<article><p>Short.</p><section id="comments-area"><p>{BODY}</p><p>{BODY}</p></section></article>', "Short."),
    "article in a widget": (f'<article><h1>Title</h1><div class="widget content"><p>{BODY}</p></div></article>', f"Title {BODY}"),
    "nested blocks": ('<article><div><div class="ad"><div>Buy</div> this</div><div><p>Kept <b>bold</b> text.</p></div></div></article>',
                      "Kept bold text."),
    "advert between paragraphs": ('<article><p>One.</p><div class="ad-slot"><p>Buy</p></div><p>Two.</p></article>', "One. Two."),
    "form and aside": ("<article><p>One.</p><form><p>Mail</p></form><aside>Side</aside><p>Two.</p></article>", "One. Two."),
    "article header": ("<header>Site</header><article><header><h1>Title</h1></header><p>Text.</p></article><footer>End</footer>", "Title Text."),
    "article header by name": ('<article><div class="article-header">Title</div><p>Text.</p></article>', "Title Text."),
    "references": ("<article><p>Fish&nbsp;&amp; chips &#8211; 3 &lt; 4</p></article>", "Fish & chips – 3 < 4"),
    "inline runs on": ("<article><p>un<b>believ</b>able<br>next</p></article>", "unbelievable next"),
    "only a main part": ("<nav>Menu</nav><main><p>Kept.</p></main><footer>End</footer>", "Kept."),
    "unclosed paragraph": ("<article><p>One.<p>Two.</article>", "One. Two."),
    "upper case": ("<ARTICLE><P>Kept.</P><NAV>Gone</NAV></ARTICLE>", "Kept."),
    "comment and style": ("<article><!-- gone --><style>p{}</style>Kept<script>if (a<b) {}</script></article>", "Kept"),
}


@pytest.mark.parametrize("name", PAGES)
def test_text_of_everyday_markup(name):
    page, text = PAGES[name]
    lines, places = page_text.page_lines(page)
    best = max(places)
    assert " ".join(line for line, place in zip(lines, places) if place == best) == text


def test_rows_without_text_and_repeated_rows(spark):
    pages = [(1, "http://a.org/1", None), (2, None, ""), (3, "http://a.org/3", "<nav>Menu</nav>"), (4, "http://a.org/4", "<article>One</article>")]
    pages += [pages[-1], (4, "http://a.org/5", "<article>Two</article>")]
    rows = page_text.main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert sorted((r["page_id"], r["text"], r["n_chars"]) for r in rows) == [
        (1, "", 0), (2, "", 0), (3, "", 0), (4, "One", 3), (4, "One", 3), (4, "Two", 3)]
    assert page_text.main_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0

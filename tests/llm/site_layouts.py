"""Synthetic HTML pages modelled on common site builders, handwritten independently of the starter pages."""

import html
import random
import re

from tests.llm.support import generate_text

# Placeholders: STORY is the article, TEXT is a boilerplate sentence outside it, and LINKS is a list of links.
PAGE_TEMPLATES = (
    "<div id=page class=site><header id=masthead><p class=site-title>TEXT</p><nav>LINKS</nav></header><div id=primary>"
    "<main id=main><article class='post-7 type-post hentry category-social'>STORY</article><div id=comments "
    "class=comments-area><ol class=comment-list><li class=comment><p>TEXT</p><li class=comment><p>TEXT</p></ol></div>"
    "</main></div><aside id=secondary class=widget-area><p>TEXT</p></aside><footer id=colophon>TEXT</footer></div>",
    "<div class=wy-grid-for-nav><nav class=wy-nav-side>LINKS</nav><section class=wy-nav-content-wrap><div "
    "class=wy-nav-content><div role=navigation>LINKS</div><div role=main class=document>STORY</div><footer>TEXT"
    "</footer></div></section></div>",
    "<div class='navbar navbar-fixed-top'>LINKS</div><div class=container><div class=row><div class=col-md-8>STORY"
    "</div><div class='col-md-4 sidebar'><p>TEXT</p>LINKS</div></div></div><div class=footer>TEXT</div>",
    "<div id=cookie-banner>TEXT<button>OK</button></div><div class='layout sidebar-right'><article>STORY</article>"
    "<div class=rail-ad>TEXT</div></div>",
    "<form id=aspnetForm><div id=ctl00_Menu>LINKS</div><div id=ctl00_MainContent>STORY</div><div id=ctl00_Footer>TEXT"
    "</div></form>",
    "<app-root><app-bar>LINKS</app-bar><main class='flex flex-col px-4'><div class='mx-auto max-w-2xl'>STORY</div>"
    "</main><footer class='py-8 text-sm'>TEXT</footer></app-root>",
    "<center><table width=760><tr><td class=leftnav>LINKS<td valign=top>STORY</table><p class=copyright>TEXT</center>",
    "<div class='off-canvas menu-closed'><div class=topbar>LINKS</div><article class=legal>STORY</article><section "
    "class=related-posts><div><h3><a href=/1>TEXT</a></h3><p>TEXT</p></div></section></div>",
)

# Placeholders within an article: TEXT is main content and JUNK is boilerplate.
CONTENT_TEMPLATES = (
    "<p>TEXT</p><p>TEXT <a href=/x>TEXT</a> TEXT</p>",
    "<section id=discussion><h2>Discussion</h2><p>TEXT</p><p>TEXT</p></section>",
    "<h2 id=side-effects>Side effects</h2><p>TEXT</p><ul><li>TEXT<li>TEXT</ul>",
    "<div class=highlight><pre><code>TEXT <span class=hljs-comment>TEXT</span></code></pre></div>",
    "<div class='admonition note'><p>TEXT</p></div>",
    "<blockquote class=pull-quote><p>TEXT</p></blockquote>",
    "<div class='ad-slot ad-slot--inline'>JUNK</div><p>TEXT</p>",
    "<div class=newsletter-signup><p>JUNK</p><form><input></form></div><p>TEXT</p>",
)


def generate_site_pages(count: int) -> list[tuple[str, str]]:
    """Generate ``count`` pairs of page HTML and expected article text."""
    rng, pages = random.Random(0), []

    def fill_text_placeholders(markup: str) -> str:
        return re.sub("TEXT", lambda _: generate_text(rng, rng.randint(5, 40)), markup)

    for index in range(count):
        article = fill_text_placeholders(
            f"<h1>{generate_text(rng, 5)}</h1><p>TEXT TEXT</p>"
            + "".join(rng.choices(CONTENT_TEMPLATES, k=4))
        )
        links = (
            "<ul>"
            + "".join(f"<li><a href=/>{generate_text(rng, 2)}</a>" for _ in range(5))
            + "</ul>"
        )
        page = (
            PAGE_TEMPLATES[index % len(PAGE_TEMPLATES)]
            .replace("LINKS", links)
            .replace("STORY", article.replace("JUNK", "TEXT"))
        )
        pages.append(
            (
                fill_text_placeholders(page),
                " ".join(html.unescape(re.sub("<[^>]*>|JUNK", " ", article)).split()),
            )
        )
    return pages

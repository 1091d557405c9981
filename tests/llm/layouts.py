"""Hand-written HTML layouts for one synthetic article, all held out from training."""

FIRST_PARAGRAPH = "Engineers finished the bridge in May, two years after the old one was swept away by a flood in the valley."
SECOND_PARAGRAPH = "Traffic returned the next morning, and the ferry that had served the town meanwhile made its last crossing."
READER_COMMENT = "I crossed it yesterday with my children and must say that it looks far better than the old one ever did."
ARTICLE = ["New bridge", FIRST_PARAGRAPH, SECOND_PARAGRAPH]

_BODY = f"<h1>New bridge</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
_LINKS = "<ul><li><a>Start</a><li><a>World</a><li><a>Sport</a></ul>"
_TOP = f"<header>Daily Paper</header><nav>{_LINKS}</nav>"
_LEGAL = "© 2020 Daily Paper. All rights reserved."
_FOOTER = f"<footer>{_LEGAL}</footer>"

LAYOUTS = {
    "semantic": f"""<header><h1>Daily Paper</h1><nav><a>Home</a> <a>World</a></nav></header><main><article><header>
        <h1>New bridge</h1></header><p>{FIRST_PARAGRAPH}<div class="ad-slot">{READER_COMMENT}</div><p>{SECOND_PARAGRAPH}
        <section id="comments"><article><p>{READER_COMMENT}</p></article></section></article><aside><p>{READER_COMMENT}</aside></main>
        <form><label>Name</label><button>Send</button></form><footer>{READER_COMMENT}</footer>""",
    "classes": f"""<body class="has-sidebar"><div id="cookieBanner">{READER_COMMENT}</div><div class="post"><h1>New bridge</h1>
        <p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></div><div class="comment-list"><p>{READER_COMMENT}</p></div>
        <div id=footer>Imprint</div>""",
    "unmarked": f"""<body><div><ul><li><a>Start</a><li><a>World</a><li><a>Sport</a></ul></div><div class="x1">
        <h1>New bridge</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></div><div>© 2020 Daily Paper. All rights reserved.</div>""",
    "wrapper with a sidebar": f"""{_TOP}<div class="layout has-sidebar"><article>{_BODY}</article>
        <div class="sidebar"><p>{READER_COMMENT}</p></div></div>{_FOOTER}""",
    "wrapper of both columns": f"""{_TOP}<div class="content-sidebar-wrap"><main><article>{_BODY}</article></main>
        <aside>{READER_COMMENT}</aside></div>{_FOOTER}""",
    "wrapper with an unknown word": f'{_TOP}<div class="grid-sidebar-end"><article>{_BODY}</article></div>{_FOOTER}',
    "page with a state": f'<div id="app" class="nav-closed with-ads">{_TOP}<main>{_BODY}</main>{_FOOTER}</div>',
    "page in a form": f'<form id="aspnetForm">{_TOP}<div id="content">{_BODY}</div>{_FOOTER}</form>',
    "article with a state": f'{_TOP}<article class="comments-open">{_BODY}</article>{_FOOTER}',
    "article with topics": f'{_TOP}<article class="post tag-social category-legal">{_BODY}</article>{_FOOTER}',
    "glued name": f'{_TOP}<main><article>{_BODY}</article><ol class="commentlist"><li><p>{READER_COMMENT}</ol></main>{_FOOTER}',
    "unmarked list of comments": f"{_TOP}<main><article>{_BODY}</article><ul><li>{READER_COMMENT}<li>{READER_COMMENT}</ul></main>",
    "comments in another language": f'<article>{_BODY}</article><div class="leserbriefe"><p>{READER_COMMENT}</p></div>{_FOOTER}',
    "signed comments": f"""<div>{_LINKS}</div><div>{_BODY}</div><div><h3>2 comments</h3><div>Kim says:<p>{READER_COMMENT}</p>
        <a>Reply</a></div><div>Sam says:<p>{READER_COMMENT}</p><a>Reply</a></div></div>""",
    "comments as articles": f"""{_TOP}<main><article>{_BODY}</article><div id="comments" class="comments-area">
        <ol class="comment-list"><li><article class="comment-body"><p>{READER_COMMENT}</p></article></ol></div></main>""",
    "teasers as articles": f"""{_TOP}<article>{_BODY}</article><section class="related-posts"><article>
        <h3><a>Old bridge</a></h3><p>{READER_COMMENT}</p></article></section>{_FOOTER}""",
    "sidebar first": f'{_TOP}<div class="sidebar-left"><p>{READER_COMMENT}</p></div><div class="entry-content">{_BODY}</div>',
    "roles": f"""<div role="banner">Daily Paper</div><div role="navigation">{_LINKS}</div><div role="main">{_BODY}</div>
        <div role="complementary"><p>{READER_COMMENT}</p></div><div role="contentinfo">{READER_COMMENT}</div>""",
    "table of columns": f"<table><tr><td>{_LINKS}</td><td>{_BODY}</td></tr><tr><td>{_LEGAL}</td></tr></table>",
    "table with classes": f"""<table><tr><td class="menu">{_LINKS}<td class="story">{_BODY}<td class="ads">{READER_COMMENT}
        </table>""",
    "tables in tables": f"""<center><table><tbody><tr><td><a>Home</a> | <a>Contact</a><tr><td><table><tr><td>{_LINKS}
        <td>{_BODY}</table><tr><td>{_LEGAL}</table></center>""",
    "insets": f"""<div class="gdpr-consent">{READER_COMMENT}</div>{_TOP}<article><h1>New bridge</h1><p>{FIRST_PARAGRAPH}</p>
        <div class="newsletter-signup"><p>{READER_COMMENT}</p></div><p>{SECOND_PARAGRAPH}</p><div class="share-buttons">{_LINKS}</div>
        </article>{_FOOTER}""",
    "nothing but the article": _BODY,
}

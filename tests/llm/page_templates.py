"""Synthetic page templates modeled on common site generators.

{H} is an article heading and {P} an article paragraph; {s} and {w} are boilerplate sentences and words.
"""

LINKS = "<ul>" + '<li><a href="/x">{w}</a></li>' * 5 + "</ul>"

TEMPLATES = {
    "news": (
        '<body class="single has-comments"><div id="gdpr"><p>{s}</p><button>{w}</button></div>'
        f'<header><a href="/">{{w}}</a><nav>{LINKS}</nav></header><main><article><header><h1>{{H}}</h1></header>'
        '<p>{P}</p><div class="inline-ad"><p>{s}</p></div><h2>{H}</h2><p>{P}</p><ul><li>{P}<li>{P}</ul><p>{P}</p>'
        '</article><section id="comments"><h2>{w}</h2><article><p>{s}</p></article><article><p>{s}</p></article>'
        "</section></main><aside><h3>{w}</h3><p>{s}</p></aside><footer><p>{s}</p></footer>"
    ),
    "blog": (
        '<div id="wrap"><div id="header"><h1><a href="/">{w}</a></h1><div class="description">{s}</div></div>'
        '<div id="content"><div class="post"><h2>{H}</h2><div class="entry"><p>{P}</p><blockquote><p>{P}</p>'
        '</blockquote><p>{P}</p></div></div><ol class="commentlist"><li><cite>{w}</cite><p>{s}</p><p>{s}</p></li></ol>'
        '<form><p>{s}</p><textarea>{s}</textarea></form></div><div id="sidebar"><h2>{w}</h2><p>{s}</p>'
        f'{LINKS}</div><div id="footer">{{s}}</div></div>'
    ),
    "minified": (
        f'<div class="_1x">{LINKS}</div><div class="_9k"><div class="_4f"><h1>{{H}}</h1><p>{{P}}</p><p>{{P}}</p>'
        '<p>{P}</p></div><div class="_2q"><h3>{w}</h3>'
        + '<div class="_7z"><b>{w}</b><p>{s}</p><a href="#">{w}</a></div>' * 4
        + '</div></div><div class="_5m">&copy; {s}</div>'
    ),
    "table": (
        "<TABLE><TR><TD><A HREF=/a>{w}</A><BR><A HREF=/b>{w}</A><TD><H1>{H}</H1><FONT SIZE=2>{P}<BR><BR>{P}<BR><BR>{P}"
        "</FONT><TR><TD COLSPAN=2><A HREF=/c>{w}</A> | <A HREF=/d>{w}</A></TABLE>"
    ),
    "page inside a form": (
        f'<form id="form1"><input type="hidden"><div id="top">{LINKS}</div><div id="ContentPane"><h1>{{H}}</h1>'
        '<p>{P}</p><p>{P}</p><p>{P}</p></div><div class="footer">{s}</div></form>'
    ),
    "manual": (
        f'<nav class="side">{LINKS}</nav><div role="main"><section><h1>{{H}}</h1><p>{{P}}</p><section><h2>{{H}}</h2>'
        '<div class="highlight"><pre>{P}</pre></div><dl><dt>{H}<dd>{P}</dl></section><section><h2>{H}</h2><p>{P}</p>'
        "</section></section></div><footer><p>{s}</p></footer>"
    ),
    "table in the article": (
        f"<header>{LINKS}</header><article><h1>{{H}}</h1><p>{{P}}</p><table><tr><th>{{H}}<th>{{H}}<tr><td>{{H}}"
        "<td>{H}<tr><td>{H}<td>{H}</table><p>{P}</p></article><footer>{s}</footer>"
    ),
    "wrapper named after its sidebar": (
        f'<div class="layout with-sidebar no-ads">{LINKS}<div class="col-8"><h1>{{H}}</h1><p>{{P}}</p><p>{{P}}</p>'
        '<p>{P}</p></div><div class="col-4 sidebar"><p>{s}</p></div></div>'
    ),
    "boilerplate within the article": (
        f"<nav>{LINKS}</nav><article><h1>{{H}}</h1><p>{{P}}</p><aside><p>{{s}}</p></aside><p>{{P}}</p>"
        '<p class="ad">{s}</p><p>{P}</p><form><p>{s}</p><input></form><div class="comments"><p>{s}</p><p>{s}</p></div>'
        "<footer>{s}</footer></article>"
    ),
    "short note under many comments": (
        '<main><h1>{H}</h1><p>{P}</p><div id="comments">'
        + '<div class="comment"><b>{w}</b><div class="content"><p>{s}</p><p>{s}</p></div></div>'
        * 30
        + "</div></main>"
    ),
    "no containers": "<h1>{H}</h1><p>{P}</p><p>{P}</p><h2>{H}</h2><p>{P}</p>",
    "one paragraph": "<html><body><p>{P}</p></body></html>",
    "no headline": f"<nav>{LINKS}</nav><div><p>{{P}}</p><p>{{P}}</p><p>{{P}}</p></div><footer>{{s}}</footer>",
    "no article": f'<header>{LINKS}</header><div class="cookie"><p>{{s}}</p></div><footer><p>{{s}}</p></footer>',
    "short list items": (
        f"<nav>{LINKS}</nav><main><h1>{{H}}</h1><p>{{P}}</p><h2>{{H}}</h2><ul>{'<li>{H}' * 8}</ul><h2>{{H}}</h2>"
        "<ol><li>{P}<li>{P}</ol></main><footer>{s}</footer>"
    ),
    "figure": (
        f'<nav>{LINKS}</nav><article><h1>{{H}}</h1><p>{{P}}</p><figure><img src="x"><figcaption>{{H}}</figcaption>'
        "</figure><p>{P}</p></article><footer>{s}</footer>"
    ),
    "linked headline": (
        f'<nav>{LINKS}</nav><article><header><h2><a href="/p">{{H}}</a></h2></header><div class="entry-content">'
        "<p>{P}</p><p>{P}</p></div></article><footer>{s}</footer>"
    ),
}

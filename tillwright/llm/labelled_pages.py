"""Pages made up for training the main-text model. The ``keep`` attribute marks the article and
``drop`` what does not belong to it; elements without either follow their parent."""

_LONG = "A sentence of the article says something at length, with clauses and a full stop. " * 4
_PLAIN = "One more sentence of the article, of middling length, ends here."
_LINKS = '<ul><li><a href="/a">Home</a></li><li><a href="/b">World news</a></li><li><a href="/c">About us</a></li></ul>'
_SOURCES = '<li><a href="/f">A report</a></li><li><a href="/g">A letter</a></li><li><a href="/h">A map</a></li>' * 2

LABELLED_PAGES = [
    f"""<body drop><nav>{_LINKS}</nav><div class="ad">Buy one, get one free.</div>
    <article keep><h1>Headline of the day</h1><p>{_LONG}</p><p>{_PLAIN}</p><p>Short.</p><ul><li>{_PLAIN}</li></ul></article>
    <footer>&copy; The paper. {_PLAIN}</footer></body>""",
    f"""<body drop><header class="site-header"><h1>The paper</h1>{_LINKS}</header><div class="cookie notice">We use cookies. {_PLAIN}</div>
    <main keep><h1>Headline</h1><p>{_LONG}</p><blockquote><p>{_PLAIN}</p></blockquote><h2>Part</h2><p>{_PLAIN}</p><pre>x = 1</pre>
    <div drop class="advert sponsored"><p>{_PLAIN}</p></div><p>{_LONG}</p></main>
    <aside class="sidebar"><h3>Most read</h3>{_LINKS}<p>{_PLAIN}</p></aside>
    <section class="comments" id="comments"><h2>Comments</h2><div class="comment"><p>{_LONG}</p></div><div class="comment reply"><p>{_PLAIN}</p></div>
    <form><label>Your name</label><p>Write a comment.</p></form></section><footer><p>{_PLAIN}</p>{_LINKS}</footer></body>""",
    f"""<body drop><div id="menu" class="menu navigation">{_LINKS}</div><div class="banner ads promo"><p>{_PLAIN}</p></div>
    <div id="content" keep class="content post entry article story body text main"><h1>Headline</h1><div><p>{_LONG}</p><p>{_LONG}</p></div>
    <table><tr><td>Rain</td><td>{_PLAIN}</td></tr></table><div drop class="share social related">{_LINKS}</div>
    <aside drop><p>{_PLAIN}</p></aside><p>{_PLAIN}</p></div>
    <div class="sidebar widget"><p>{_PLAIN}</p>{_LINKS}</div><form class="newsletter subscribe login search"><p>{_PLAIN}</p></form>
    <div id="footer" class="footer copyright legal"><p>{_PLAIN}</p></div></body>""",
    f"""<body drop><nav class="nav breadcrumb">{_LINKS}</nav><article keep class="post content"><header drop><p>By a writer, 3 May</p>{_LINKS}</header>
    <section><h2>Part one</h2><p>{_LONG}</p><figure><figcaption>{_PLAIN}</figcaption></figure></section><section><h3>Part two</h3><p>{_LONG}</p><ol><li>{_PLAIN}</li>
    <li>{_PLAIN}</li></ol></section><div drop class="notice alert popup modal"><p>{_PLAIN}</p></div><div drop class="ad ads"><p>{_PLAIN}</p></div>
    <section drop class="comments responses"><article class="comment"><p>{_LONG}</p></article><article class="comment"><p>{_LONG}</p></article></section>
    <footer drop><p>{_PLAIN}</p></footer></article><div class="header header-top"><p>{_PLAIN}</p></div></body>""",
    f"""<body drop><nav>{_LINKS}</nav><article keep><h1>Two words.</h1><p>Two words.</p><p>Three more words.</p><p>{_PLAIN}</p><p>Yes.</p><p>No.</p><h2>Why</h2>
    <p>{_PLAIN}</p><ul><li>One.</li><li>Two.</li><li>Three.</li></ul><div><p>{_PLAIN}</p></div></article><div class="comment-list comments"><div class="comment"><p>{_LONG}</p></div>
    <div class="comment"><p>{_LONG}</p><p>{_PLAIN}</p></div></div><div class="ad"><p>{_PLAIN}</p></div><div class="notice">{_PLAIN}</div><footer>{_PLAIN}</footer></body>""",
    f"""<body drop><header><p>{_PLAIN}</p></header><main keep><section><h1>Headline</h1><p>{_PLAIN}</p><p>{_PLAIN}</p><p>{_LONG}</p><p>Short.</p>
    <ul><li>{_PLAIN}</li><li>{_PLAIN}</li><li>Tea.</li><li>Milk.</li><li>Salt.</li></ul><ol><li>First.</li><li>{_PLAIN}</li><li>Last.</li></ol></section>
    <section drop class="comments"><article class="comment"><p>{_LONG}</p><p>{_LONG}</p></article><article class="comment"><p>{_LONG}</p></article></section>
    <form drop><p>{_PLAIN}</p></form></main><aside><p>{_LONG}</p><p>{_PLAIN}</p></aside><div class="sidebar"><p>{_PLAIN}</p></div></body>""",
    f"""<body drop><nav>{_LINKS}</nav><article keep><h1>A long read</h1>{f"<p>{_PLAIN}</p><p>Short.</p><p>{_LONG}</p>" * 20}<div drop class="ad"><p>{_PLAIN}</p></div></article>
    <aside>{_LINKS}</aside><footer>{_PLAIN}</footer></body>""",
    *[
        f"""<body drop><nav>{_LINKS}</nav><{tag} keep>{text}</{tag}><footer><p>{_PLAIN}</p>{_LINKS}</footer></body>"""
        for tag in ("article", "main")
        for text in (
            _PLAIN,
            f"{_PLAIN}<p>{_PLAIN}</p>",
            f'<h1><a href="/d">A linked headline</a></h1><p>{_PLAIN}</p>',
            f'<p>{_PLAIN}</p><p><a href="/e">A linked paragraph</a></p>',
            f'<p>{_PLAIN}</p><h2>Sources</h2><ul>{_SOURCES}</ul>',
            f'<p>{_PLAIN}</p><p><a href="/e">A linked paragraph</a></p><ul>{_SOURCES}</ul>',
            f'<p>{_PLAIN}</p>' + '<ul><li><a href="/f">A report</a></li></ul>' * 4,
        )
    ],
]

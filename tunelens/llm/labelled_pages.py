"""Small pages with labelled main text, from which the content model learns.

All pages are made up. ``[20]`` stands for 20 words of text. ``main`` marks an element that belongs to
the main text with everything in it, ``other`` an element within that does not.
"""

PAGES = (
    """<body><header class="site-header"><a>[2]</a></header><nav><ul><li><a>[1]</a><li><a>[1]</a><li><a>[2]</a></ul></nav>
    <div class="ad">[9]</div><article main><h1>[7]</h1><p>[40]<p>[25]<p>[3]<p>[60]<h2>[3]</h2><p>[30]</article>
    <aside><h3>[2]</h3><ul><li><a>[5]</a><li><a>[6]</a></ul></aside><footer>[8]</footer></body>""",
    """<body><div id="top-menu"><a>[1]</a> <a>[1]</a> <a>[1]</a></div><div class="cookie-notice"><p>[18]</p></div>
    <div id="wrapper"><div class="post-content" main><h1>[5]</h1><p>[50]<p>[35]<blockquote>[12]</blockquote><p>[1]<p>[20]
    <ul><li>[6]<li>[9]</ul></div><div class="sidebar"><h4>[2]</h4><p>[14]</p></div></div>
    <section id="comments"><h3>[2]</h3><div class="comment"><p>[22]</p></div><div class="comment"><p>[11]</p></div>
    <form><label>[2]</label><p>[6]</p></form></section><div class="footer"><p>[10]</p></div></body>""",
    """<body><nav><a>[1]</a><a>[2]</a></nav><main main><h1>[4]</h1><p>[15]<p>[28]<table><tr><td>[2]<td>[3]</table><p>[2]
    <div class="newsletter" other><p>[13]</p></div><p>[44]<pre>[10]</pre><aside other><p>[16]</p></aside><p>[33]</main>
    <footer><p>[7]</p><ul><li><a>[2]</a><li><a>[1]</a></ul></footer></body>""",
    """<body main><h1>[5]</h1><p>[30]<p>[45]<p>[4]<p>[22]</body>""",
    """<body><div class="banner">[6]</div><div><ul class="nav"><li><a>[1]</a><li><a>[1]</a></ul></div>
    <div class="story" main><h2>[8]</h2><div>[35]</div><div>[20]</div><div class="share" other><a>[1]</a> <a>[1]</a></div>
    <div>[50]</div></div><div class="related"><h3>[2]</h3><a>[6]</a><a>[7]</a></div><div id="footer">[9]</div></body>""",
    """<body><header><h2>[3]</h2><form><p>[2]</p></form></header><article main><header><h1>[6]</h1></header><section><p>[38]
    <figure><figcaption>[7]</figcaption></figure><p>[5]<p>[26]</section><section><h2>[2]</h2><p>[41]</section>
    <footer other><p>[9]</p></footer></article><div class="promo advert"><p>[15]</p></div><div role="alert"><p>[12]</p></div>
    <footer><small>[11]</small></footer></body>""",
    """<body><header><a>[2]</a><p>[6]</p></header><div class="page"><div class="content" main><h1>[2]</h1><p>[11]<p>[1]<ul><li>[1]
    <li>[2]<li>[4]</ul><p>[9]</div><div class="sidebar"><p>[9]</p></div></div><div id="comments"><p>[10]</p></div>
    <form><p>[2]</p></form><footer>[2]</footer></body>""",
    """<body main><p>[2]</body>""",
    """<body main>[4]</body>""",
    """<body main><div><p>[12]<p>[3]</div><div><p>[19]</div></body>""",
    """<body><div class="nav-bar"><a>[1]</a></div><div class="entry" main><div><p>[8]<p>[14]<div><p>[6]</div></div></div>
    <div class="ads">[14]</div><div class="disclaimer notice"><p>[25]</p></div><div class="footer-links"><a>[3]</a></div></body>""",
    """<body><header><p>[45]</p></header><nav><p>[60]</p><ul><li><a>[12]</a><li><a>[20]</a></ul></nav><article main><h1>[5]</h1>
    <p>[12]<p>[30]<ul><li><a>[3]</a><li><a>[5]</a><li><a>[2]</a></ul><p>[8]<table><tr><td><a>[2]</a><td>[1]</table></article>
    <aside><p>[80]</p><p>[35]</p><p>[150]</p></aside><section class="comments"><div class="comment"><p>[90]</p><p>[40]</p></div>
    <div class="comment"><p>[200]</p></div></section><form><p>[50]</p><p>[120]</p></form><footer><p>[70]</p><p>[180]</p></footer></body>""",
    """<body><div class="cookie-consent"><p>[100]</p><p>[40]</p></div><div class="advert"><p>[60]</p><p>[30]</p></div><div class="content" main>
    <h1>[6]</h1><p>[40]<ol><li><a>[6]</a><li><a>[4]</a></ol><p>[10]<div class="sponsored" other><p>[50]</p><p>[110]</p></div><p>[70]</div>
    <div class="sidebar"><p>[45]</p><p>[90]</p><p>[200]</p></div><div id="comments"><p>[35]</p><p>[160]</p></div>
    <div class="newsletter"><p>[55]</p></div><div class="footer"><p>[140]</p><p>[65]</p></div></body>""",
    """<body><div class="popup notice"><p>[75]</p></div><main main><h1>[3]</h1><p>[20]<p>[9]<dl><dt>[2]<dd><a>[3]</a></dl><aside other><p>[90]</p>
    <p>[45]</p></aside><p>[50]<footer other><p>[60]</p></footer></main><div class="related"><p>[40]</p><p>[85]</p></div>
    <div class="banner ad"><p>[130]</p></div><form class="search"><div>[45]</div></form><footer><div>[95]</div></footer></body>""",
)

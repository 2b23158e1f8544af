"""Small labelled pages to train the extraction model on. All are made up for training.

The attribute ``data-keep`` marks an element and all below it as main text, or, with the
value ``no``, as none. The model never sees the attribute.
"""

PAGES = [
    """<body><nav class="menu"><ul><li><a>Home</a></li><li><a>News</a></li></ul></nav><article data-keep><h1>A bridge
    opens</h1><p>The new bridge was opened on Monday by the mayor, after four years of work.</p><p>Traffic was light.</p>
    <div class="ad" data-keep="no">Buy two tyres and get one free this week only.</div><ul><li>Length: 300 m</li></ul>
    </article><footer>All rights reserved. Contact us.</footer></body>""",
    """<body><header class="site-header"><div class="logo"><a>The Daily</a></div><form><label>Search</label></form></header>
    <div class="cookie-notice"><p>We use cookies to make this site better for you.</p></div><main><div class="post-content"
    data-keep><h2>Baking bread at home</h2><p>Mix flour, water and salt, and let the dough rest for one night.</p>
    <blockquote>Good bread takes time.</blockquote><pre>500 g flour</pre></div><aside class="sidebar"><h3>Popular</h3><ul>
    <li><a>Ten soups</a></li><li><a>Five cakes</a></li></ul></aside></main><section class="comments"><h3>Comments</h3><div
    class="comment"><p>I tried this recipe and it was wonderful, thank you very much!</p></div></section></body>""",
    """<body><div id="nav"><a>Start</a> <a>Shop</a></div><div id="content" data-keep><h1>How tides work</h1><p>The moon pulls
    the sea towards it, and the earth turns below.</p><table><tr><td>High tide</td><td>06:12</td></tr></table><p>Yes.</p>
    </div><div id="footer"><p>Copyright by the authors. Imprint and privacy policy.</p></div></body>""",
    """<body><div class="banner advert"><p>Special offer: subscribe today and save half of the price.</p></div><article
    data-keep><header><h1>Election results</h1><p>By our reporter</p></header><section><p>The count ended late on Sunday,
    and the result was close in most towns.</p><figure><figcaption>Voters in the rain</figcaption></figure></section>
    </article><div class="related"><h4>Read more</h4><a>Last year's vote</a><a>The parties</a></div><footer><ul><li>
    <a>Terms</a></li><li><a>Help</a></li></ul></footer></body>""",
    """<body><ul class="breadcrumb"><li><a>Docs</a></li><li><a>Guide</a></li></ul><main data-keep><h1>Installing</h1><p>First
    download the package, then unpack it.</p><ol><li>Open a terminal.</li><li>Run the installer and follow it.</li></ol><h2>
    Options</h2><dl><dt>quiet</dt><dd>Prints nothing at all.</dd></dl></main><div class="newsletter popup"><form><p>Get our
    letter every week.</p><label>Address</label><button>Send</button></form></div></body>""",
    """<body><nav><a>One</a><a>Two</a></nav><div class="article-body" data-keep><p>It snowed for three days, and the pass stayed
    closed until Thursday evening.</p><p>Ok.</p><p>See <a>the map</a> for open roads in the region.</p></div><div
    class="share social"><a>Share</a><a>Send</a></div><div class="ads"><p>Winter coats from forty, now in every shop near
    you.</p></div><div id="comments"><ol><li><p>We were stuck there for hours, nobody told us anything.</p></li></ol></div>
    <footer><p>Published by the Mountain Press, all rights reserved.</p></footer></body>""",
    """<body><header><h1>City blog</h1><nav><ul><li><a>About</a></li></ul></nav></header><article data-keep><h1>A walk in the
    old town</h1><p>We started at the gate and walked along the wall to the river.</p><p>Lovely.</p><p>At the end there was
    coffee.</p></article><aside><p>The author lives here and writes about walks, food and people.</p></aside><footer>Made
    in 2020 by the city blog. Some words about the site that are rather long.</footer></body>""",
    """<body class="home blog"><div id="page" class="site"><header class="site-header"><p class="site-title"><a>Green
    thumbs</a></p><p class="site-description">Notes from a small garden, every week.</p></header><div class="site-content">
    <div class="entry-content" data-keep><p>The first roses are out.</p><p>More rain is due.</p></div><div class="widget-area">
    <div class="widget"><h2>Recent posts</h2><ul><li><a>Sowing beans</a></li><li><a>Compost</a></li></ul></div><div
    class="widget"><p>Sign up to hear of new posts by email, once a week.</p></div></div></div><footer class="site-footer"><p>
    Proudly built with free software.</p></footer></div></body>""",
    """<body><div class="wrap"><div class="top"><a>Sign in</a></div><div class="post" data-keep><h2 class="entry-title">Late
    trains</h2><div class="entry-content"><p>Two trains were late today.</p></div></div><div class="widget-area"><h3>Archive
    </h3><ul><li><a>March</a></li><li><a>April</a></li></ul><p>This site is run by people who like trains a lot.</p></div><div
    class="footer"><p>Write to us with any question about this site.</p></div></div></body>""",
]

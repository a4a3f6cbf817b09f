"""Small web pages, made up to train the extraction of main text.

``<x-main>`` encloses the main text of a page and is removed before training;
all other text on the page is not main text.
"""

PAGES = (
    """<html><head><title>Bread</title></head><body><header class="site-header"><a href="/">Home bakery</a>
    <form class="search"><input type="text"><button>Search</button></form></header>
    <nav class="menu"><ul><li><a href="/a">Recipes</a></li><li><a href="/b">Tools</a></li></ul></nav>
    <main><x-main><article><h1>Bread at home</h1><p>Flour, water, salt and time are all that a good loaf needs.</p>
    <p>Mix them in the evening and bake in the morning.</p><ul><li>500 g of flour</li><li>350 g of water</li></ul>
    </article></x-main></main><aside class="sidebar"><h3>Popular</h3><ul><li><a href="/c">Cakes</a></li></ul></aside>
    <footer><p>&copy; Home bakery. All rights reserved.</p></footer></body></html>""",
    """<html><body><nav><ul><li><a href="/x">World</a></li><li><a href="/y">Sport</a></li></ul></nav>
    <div class="ad">Buy two pairs of shoes and pay for one of them today.</div>
    <article><x-main><h1>River rises</h1><p>The river rose by a metre during the night and fell again at noon.</p>
    <p>Nobody was hurt.</p><blockquote>We slept through it.</blockquote></x-main></article>
    <footer>&copy; news.example &middot; Written for people who like to read.</footer></body></html>""",
    """<html><body><div id="header"><h1>My garden notes</h1><p>Thoughts about plants</p></div>
    <div id="content"><x-main><div class="post"><h2>Tomatoes</h2><div class="post-body"><p>They want sun and a wall behind them.</p>
    <p>Water them from below.</p><table><tr><td>May</td><td>plant</td></tr></table></div></div></x-main>
    <div class="comments" id="comments"><h3>Comments</h3><div class="comment"><p>Mine died, sadly, in spite of all the water.</p></div>
    <div class="comment"><p>Thank you for this, it helped me a lot.</p></div></div></div>
    <div id="sidebar" class="widget"><p>About me: I garden and write.</p><ul><li><a href="/1">Archive</a></li></ul></div>
    <div id="footer"><p>Powered by patience</p></div></body></html>""",
    """<html><body><div class="cookie-notice banner"><p>We use cookies to make this site work.</p><button>Accept</button></div>
    <div class="wrapper"><div class="nav navbar"><a href="/">Start</a> <a href="/faq">Questions</a></div>
    <section class="main article-content"><x-main><h1>How tides work</h1><p>The moon pulls at the sea.</p><p>The sun does so too, but less.</p>
    <pre>high tide: 12 h 25 min apart</pre></x-main><div class="share social"><a href="/s">Share this page</a></div></section>
    <div class="related"><h3>Read next</h3><p><a href="/m">The moon and the calendar</a></p></div>
    <div class="newsletter subscribe"><form><p>Get our letter once a week.</p><input><button>Sign up</button></form></div></div></body></html>""",
    """<html><body><aside><p>This page is kept for reference only.</p></aside><div role="main"><x-main><h1>Knots</h1>
    <p>A knot holds because the rope rubs against itself.</p><dl><dt>Bowline</dt><dd>A loop that does not slip.</dd></dl></x-main></div>
    <section class="user-comments"><article class="comment"><p>I tied this one on my boat last summer and it held.</p></article>
    <article class="comment reply"><p>So did I.</p></article></section>
    <div class="advert sponsored"><p>Ropes of all sizes, delivered to your door.</p></div>
    <div class="copyright">&copy; Knots and more</div></body></html>""",
    """<html><body><div class="top-menu"><ul><li><a href="/1">Start</a></li><li><a href="/2">Contact</a></li></ul></div>
    <div class="breadcrumb"><a href="/">Start</a> &gt; <a href="/k">Kitchen</a></div>
    <article class="entry"><x-main><header><h1>Sharp knives</h1></header><section><h2>Stones</h2><p>Use a coarse stone first and a fine one after it.</p></section>
    <section><h2>Angle</h2><p>Keep it at fifteen degrees, see <a href="/a">our drawing</a>.</p></section></x-main></article>
    <div class="notice alert"><p>Our shop is closed on Monday.</p></div><div class="ads promo"><p>Knives from nine euros.</p></div>
    <footer class="site-footer"><ul><li><a href="/p">Privacy</a></li></ul><p>Imprint and terms of use</p></footer></body></html>""",
    """<html><body><x-main><h1>A plain page</h1><p>It has no menus at all, only paragraphs.</p><p>Here is the second of them.</p></x-main></body></html>""",
    """<html><body><header><h1>Valley post</h1><p>News from the valley</p></header><div class="content"><x-main><h2>Rain</h2>
    <p>It rained for a week and the fields are under water.</p><p>More is to come.</p></x-main></div>
    <div class="sidebar"><h3>This week</h3><p>Market on Friday, concert on Saturday.</p></div>
    <div class="comments"><p>My cellar is full of water, I fear.</p></div><footer><p>Valley post, printed since 1901</p></footer></body></html>""",
    """<html><body><nav><a href="/">Start</a></nav><main><x-main><h1>Bees</h1><p>A hive makes honey for the winter.</p><p>In spring it swarms.</p></x-main>
    <form class="contact"><p>Write to the bee keeper</p><label>Name</label><input></form><aside><p>Honey is also good for a cough.</p></aside>
    <section class="comments"><h2>What readers say</h2><p>I was stung twice and still like them.</p></section></main>
    <div class="cookie"><p>This site stores cookies on your device.</p></div></body></html>""",
    """<html><body><div id="page"><div id="menu"><ul><li><a href="/1">One</a></li></ul></div><div class="text body"><x-main><h1>Snow</h1>
    <p>Snow is white because it scatters all light.</p><ol><li>Fresh snow is light.</li><li>Old snow is heavy.</li></ol><p>It melts from below.</p></x-main></div>
    <div class="discussion replies"><div class="reply"><p>Ours was grey this year.</p></div></div></div></body></html>""",
    """<html><body><div class="header top"><p>The weekly letter</p></div><div class="article story"><x-main><h1>Salt</h1><p>Salt was once worth its weight in silver.</p>
    <p>Roads were built for it.</p><figure><figcaption>A salt road in winter</figcaption></figure><ul><li>sea salt</li><li>rock salt</li></ul></x-main></div>
    <div class="ad banner"><p>Try our new salt mill, now at half the price.</p></div><div class="footer bottom"><p>Sent every Monday</p></div></body></html>""",
    """<html><body><header><a href="/">Coast news</a></header><article class="story"><x-main><h1>The ferry is back</h1><p>After two years the ferry crosses the bay again.</p></x-main>
    <div class="ad"><p>Boots for every weather, now with a second pair for free.</p></div><x-main><p>It leaves every hour from six in the morning.</p><p>Bicycles travel without a ticket.</p></x-main>
    <section class="comments"><h3>Comments</h3><p>I waited for this every single day, thank you.</p><p>The old one was faster.</p></section></article>
    <footer><p>Coast news, all rights reserved</p></footer></body></html>""",
    """<html><body><nav><ul><li><a href="/1">Home</a></li><li><a href="/2">Maps</a></li></ul></nav><main><article><x-main><h2>Walking in fog</h2>
    <p>Stay on the path and keep the sound of the water on your left.</p></x-main><aside class="promo sponsored"><p>Lamps that shine through any fog, from our partner.</p></aside>
    <x-main><p>If you lose it, stop and wait.</p><ul><li>Take a whistle.</li><li>Take a warm coat.</li></ul></x-main>
    <div class="related"><a href="/a"><h4>Walking in snow</h4><p>What to take with you when the paths are white.</p></a></div>
    <div class="comments reply"><div class="comment"><p>We got lost there last year, it was no fun at all.</p></div></div></article></main>
    <div class="cards"><a href="/b"><h4>Ten lakes</h4><p>Where to swim when the sea is too cold for it.</p></a><a href="/c"><h4>Three huts</h4><p>Sleep well above the valley.</p></a></div></body></html>""",
)

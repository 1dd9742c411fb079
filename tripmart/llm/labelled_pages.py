"""Made-up pages that teach which blocks are main text: those marked with ``data-main``."""

LABELLED_PAGES = (
    # A news article with everything around it that a page may have.
    """<html><head><title>Harbour bridge reopens</title></head><body>
    <header><a href="/">The Daily Tide</a> <span>News for the coast</span></header>
    <nav><a href="/n">News</a> <a href="/s">Sport</a></nav>
    <div class="ad">Buy two pairs of boots this week and get the third pair for half the usual price in all shops.</div>
    <article><h1 data-main>Harbour bridge reopens</h1><p data-main>Short.</p>
    <p data-main>After nine months of repairs the old harbour bridge opened to traffic on Monday, two weeks early.</p>
    <p data-main><a href="/map">A map of the new lanes</a></p><p data-main>Buses follow in May.</p>
    <p data-main><a href="/plan">The timetable</a></p><p data-main>Or walk.</p><p data-main><a href="/path">The path along the quay</a></p>
    <aside>More on bridges and the people who build them, every Friday in our weekend pages.</aside></article>
    <section class="comments"><p>I have waited for this day for so long, and now the queue at the old gate is gone at last.</p></section>
    <footer>All rights reserved by the publisher of these pages and its partners in other towns.</footer></body></html>""",
    # An article followed by plain boxes without telling names.
    """<body><div><a href="/">Home</a></div><article><p data-main>Yes.</p><h2 data-main>Why it matters</h2>
    <p data-main>Rivers carry sand to the sea, and the sea carries it back along the shore with every tide.</p></article>
    <div>Our office is open from nine to five on all weekdays, and on Saturdays until noon in the summer months.</div>
    <div><a href="/a">Imprint</a> <a href="/b">Privacy</a></div></body>""",
    # No article element: long blocks with few links are the text, and headings next to them.
    """<body><div><a href="/">Home</a> <a href="/blog">Blog</a> <a href="/about">About</a></div><div>Since 1998</div>
    <div><a href="/de">Deutsch</a></div>
    <div><h1 data-main>How to prune a pear tree</h1>
    <p data-main>Wait for a dry day in late winter, when the buds still sleep and the wood is easy to read from all sides.</p>
    <p data-main>Cut dead wood first. Then take out branches that cross, and leave the collar of each branch where it is.</p>
    <p data-main>Stop before a quarter of the crown is gone; the tree needs the rest to feed itself through the summer.</p></div>
    <div><a href="/1">Older posts</a></div><p>Printed on paper</p><div><a href="/2">Contact</a> <a href="/3">Terms of use</a></div></body>""",
    """<body><ul><li><a href="/x">Recipes</a></li><li><a href="/y">Kitchen tools and other things we like</a></li></ul>
    <p data-main>Rinse the lentils until the water runs clear, then simmer them with a bay leaf for about twenty minutes.</p>
    <p data-main>Serve warm.</p>
    <p data-main>They keep for three days in a closed jar, and taste better on the second day than they do on the first.</p>
    <form>Your mail address, so that we can send you our letter with new recipes each month <input></form>
    <ul><li><a href="/z">Next recipe: roasted carrots with honey and thyme</a></li></ul></body>""",
    """<body><div><a href="/">Start</a> <a href="/all">All letters</a></div><div>Letters home</div><div><a href="/in">Sign in</a></div>
    <h2 data-main>A letter from the island</h2><p data-main>The boat came late, and the mail was wet.</p>
    <p data-main>We dried the letters on the stove and read them aloud.</p><p data-main>Nobody slept much that night.</p>
    <p data-main>In the morning the wind had turned, and the boat left.</p>
    <div><a href="/prev">Previous letter</a></div><div>Made by hand</div><div><a href="/rules">House rules</a></div></body>""",
    """<body><div><a href="/">The orchard</a></div><div>Est. 1950</div><div><a href="/visit">Plan a visit to the orchard</a></div>
    <h1 data-main>Old apples</h1><p data-main>Most of our trees were planted before anyone here was born, and nobody wrote their names down.</p>
    <h2 data-main>Names</h2><p data-main>So we ask the neighbours, who remember what their grandparents used to call each of them.</p>
    <div><a href="/shop">To the shop, which is open until six</a></div><div>Thank you</div><div><a href="/way">How to find us</a></div></body>""",
    """<body><div id="cookie-notice">We use cookies to measure visits and to remember your choices on this and later visits.</div>
    <main><header><h1 data-main>Minutes of the meeting</h1></header><ul><li data-main>Roof</li><li data-main>Budget for the next year</li></ul>
    <table><tr><td data-main>12</td><td data-main>34</td></tr></table>
    <div class="share"><a href="/t">Share</a></div></main>
    <div class="sidebar"><p>The archive holds the minutes of all meetings since the club was founded in the old mill.</p></div></body>""",
    # Menus inside an article, without telling names: runs of short blocks that are all links.
    """<body><div><a href="/">Garden notes</a></div><article><ul><li><a href="/g/1">Soil</a></li><li><a href="/g/2">Seeds</a></li>
    <li><a href="/g/3">Tools</a></li><li><a href="/g/4">Pests and weeds</a></li></ul><h1 data-main>Sowing beans</h1>
    <p data-main>Wait until the nights are mild, then lay the beans in a row, a hand apart and two fingers deep.</p>
    <p data-main>Water once.</p><p data-main>Poles go in before the plants come up, so that no root is hurt when they are driven in.</p>
    <div><a href="/s/1">Sowing peas</a></div><div><a href="/s/2">Sowing carrots in rows</a></div><div><a href="/s/3">Pumpkins</a></div>
    <div><a href="/s/4">All notes of this year</a></div></article></body>""",
    """<body><main><div><a href="/a">Trains</a></div><div><a href="/b">Trams</a></div><div><a href="/c">Ferries</a></div>
    <h1 data-main>The night train</h1><p data-main>It leaves at ten.</p><p data-main>Beds are made before the border, and breakfast
    comes with the first light over the lake.</p><h2 data-main>Fares</h2><p data-main>Children travel free.</p>
    <ul><li><a href="/d">The slow train</a></li><li><a href="/e">The mail train</a></li><li><a href="/f">Stations</a></li></ul></main></body>""",
    # Single linked paragraphs between others belong to an article, whatever their length.
    """<body><nav><a href="/">Home</a></nav><article><h1 data-main>The old mill</h1>
    <p data-main>The mill stands where the two streams meet, and its wheel has turned since the days of the last duke.</p>
    <p data-main><a href="/m1">Opening times</a></p><p data-main>Bring boots, since the path along the stream is wet in every season but high summer.</p>
    <p data-main><a href="/m2">Map</a></p><p data-main>Bread is baked on the first Sunday of each month.</p>
    <p data-main><a href="/m3">How the miller's family kept the wheel turning through the winter</a></p><p data-main>Dogs may come along.</p>
    <p data-main><a href="/m4">All the mills on this stream</a></p><p data-main>The last tour starts at four in the afternoon, so be there in time.</p>
    <p data-main><a href="/m5">Book a tour</a></p><p data-main>See you.</p></article><div>Printed on paper</div></body>""",
    # One paragraph between links, on pages that name no article.
    """<body><div><a href="/">Home</a></div><p data-main>The ferry does not run today, because the wind is too strong for the small boat at the north pier.</p>
    <div><a href="/contact">Contact</a></div></body>""",
    """<body><div><a href="/">Town library</a></div><p data-main>We are closed until the new roof is finished in March.</p>
    <div><a href="/hours">Usual hours</a></div></body>""",
    # Headlines that are links, as the first block of an article.
    """<body><ul><li><a href="/">Home</a></li><li><a href="/all">All letters</a></li></ul><article><h1 data-main><a href="/p/7">Rain</a></h1>
    <p data-main>It rained.</p><p data-main>By noon the lane was a stream, and the children sailed paper boats to the bridge.</p></article></body>""",
    """<body><article><h2 data-main><a href="/p/8">A short walk to the lake and back</a></h2><p data-main>Take the lower path.</p></article>
    <article><h2 data-main><a href="/p/9">Snow</a></h2><p data-main>It came overnight and stayed until the end of the week, to the joy of all.</p>
    <p data-main>Then it melted.</p></article><footer><a href="/about">About</a></footer></body>""",
)

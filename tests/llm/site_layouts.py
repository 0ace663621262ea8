"""Synthetic, hand-written HTML test pages modelled on common publishing systems.

``{a}``, ``{b}`` and ``{title}`` are placeholders for the article content. Everything else is boilerplate.
"""

LINKS = '<a href="/a">Home</a> <a href="/b">News</a> <a href="/c">About us</a>'
TWO_PARAGRAPHS = "<p>{a}</p><p>{b}</p>"

MISLEADING_LAYOUTS = {
    "a state on the article": f'<article class="post has-comments">{TWO_PARAGRAPHS}</article>',
    "a tag on the article": f'<article class="post tag-work-related">{TWO_PARAGRAPHS}</article>',
    "a state on a wrapper": f'<div class="page comments-open"><article>{TWO_PARAGRAPHS}</article></div>',
    "a layout's name": f'<div class="layout with-sidebar"><div class="content">{TWO_PARAGRAPHS}</div></div>',
    "a form around everything": f'<form action="/"><div class="content">{TWO_PARAGRAPHS}</div></form>',
    "an advert in a span": '<article><p>{a}</p><span class="advert">Buy our shoes</span><p>{b}</p></article>',
    "an advert in an insertion": '<article><p>{a}</p><ins class="ads">{other}</ins><p>{b}</p></article>',
    "an advert in a paragraph": '<article><p>{a} <span class="ad">Cheap flights</span> {b}</p></article>',
    "a teaser": f'<article>{TWO_PARAGRAPHS}</article><div class="sidebar"><article><p>{{other}}</p></article></div>',
    "embedded comments": f'<main>{TWO_PARAGRAPHS}<div id="disqus_thread"><p>{{other}}</p></div></main>',
    "comments beside": f'<main><article>{TWO_PARAGRAPHS}</article><div id="disqus_thread"><p>{{other}}</p></div></main>',
    "a menu in a cell": f"<table><tr><td>{LINKS}</td><td>{TWO_PARAGRAPHS}</td></tr></table>",
    "hidden inline text": "<article><p>{a} <span hidden>not shown</span></p><p>{b}</p></article>",
}
PAGE_WRAPPERS = [
    "%s",
    f"<html><body><nav>{LINKS}</nav>%s<footer>© 2025 Example</footer></body></html>",
]

UNSEEN_LAYOUTS = {
    "blog theme": f"""<body class="single single-post postid-7 right-sidebar"><a class="skip-link" href="#c">Skip</a>
        <div id="page" class="hfeed site"><header id="masthead"><p class="site-title">Site</p>
        <nav>{LINKS}</nav></header>
        <div id="primary" class="content-area"><main id="main"><article class="post-7 type-post hentry category-ads">
        <header class="entry-header"><h1 class="entry-title">{{title}}</h1><div class="entry-meta">3 May</div></header>
        <div class="entry-content">{TWO_PARAGRAPHS}<div class="sharedaddy sd-sharing">{LINKS}</div></div>
        <footer class="entry-footer">Posted in News</footer></article><div id="comments" class="comments-area">
        <ol><li class="comment even depth-1"><article class="comment-body"><p>{{other}}</p></article></li></ol></div>
        </main></div><div id="secondary" class="widget-area"><p>{{other}}</p></div></div>""",
    "wiki": f"""<div id="mw-head">{LINKS}</div><div id="content" class="mw-body" role="main">
        <h1 id="firstHeading">{{title}}</h1><div id="bodyContent"><div class="mw-parser-output"><p>{{a}}</p>
        <div id="toc" role="navigation"><ul><li><a href="#1">History</a><li><a href="#2">Use</a></ul></div><p>{{b}}</p>
        </div></div></div><div id="mw-panel"><h3>Tools</h3>{LINKS}</div><div id="footer">{{other}}</div>""",
    "utility classes": f"""<div class="flex items-center px-4">{LINKS}</div><div class="mx-auto max-w-3xl md:grid">
        <article class="prose dark:prose-invert"><h1 class="text-3xl font-bold">{{title}}</h1>
        <p class="mt-4 text-gray-700">{{a}}</p><p class="mt-4">{{b}}</p></article>
        <div class="sticky top-0 w-64"><p class="text-sm">{{other}}</p></div></div>""",
    "hashed classes": f"""<div id="__next"><div class="css-1x9qz">{LINKS}</div><main class="sc-bdVaJa kQzP">
        <div class="e1fj2"><h1 class="css-88">{{title}}</h1></div><div class="css-53u"><p class="e9">{{a}}</p></div>
        <div class="css-53u"><p class="e9">{{b}}</p></div></main><div class="css-7ab"><p>{{other}}</p></div></div>""",
    "manual": f"""<div class="related" role="navigation">{LINKS}</div><div class="document"><div class="bodywrapper">
        <div class="body" role="main"><section id="usage"><h1>{{title}}</h1><p>{{a}}</p><div class="highlight-python">
        <pre><span class="nb">{{b}}</span></pre></div></section></div></div>
        <div class="sphinxsidebar"><h3>This page</h3>{LINKS}</div></div><div class="footer">Built in 2025</div>""",
    "nested tables": f"""<center><table><tr><td colspan=2><font size=5>{LINKS}</font></td></tr><tr><td width=150>
        <a href=a>One</a><br><a href=b>Two</a><br></td><td><table><tr><td><h2>{{title}}</h2><font>{{a}}<br><br>{{b}}
        </font></td></tr></table></td></tr><tr><td>{LINKS}</td></tr></table></center>""",
    "names in another language": f"""<div id="kopf">{LINKS}</div><div id="mitte"><article class="beitrag">
        <h1>{{title}}</h1>{TWO_PARAGRAPHS}</article><div class="leserbriefe"><div><b>Anna</b><p>{{other}}</p></div>
        <div><b>Ben</b><p>{{other}}</p></div></div></div><div id="fuss">Impressum</div>""",
    "news site": f"""<div id="onetrust-banner-sdk"><p>{{other}}</p><button>Accept</button></div>
        <header class="c-globalHeader">{LINKS}</header><main><article class="c-story c-story--has-ads">
        <h1 class="c-story__headline">{{title}}</h1><div itemprop="articleBody"><p>{{a}}</p>
        <div class="dfp-ad-unit mpu"><span>Advertisement</span></div><aside><p>{{other}}</p></aside><p>{{b}}</p></div>
        </article><section class="more-stories"><article><h3><a href=x>Another day</a></h3></article>
        <article><h3><a href=y>And a third</a></h3></article></section></main><footer>{LINKS}</footer>""",
}

# Layouts whose articles use boilerplate-like names, or whose boilerplate has no identifying names.
UNCONVENTIONAL_LAYOUTS = {
    "card grid": f"""<nav class="navbar navbar-expand-lg">{LINKS}</nav><div class="container"><div class="row">
        <div class="col-md-8"><div class="blog-post"><h1 class="mb-1">{{title}}</h1>{TWO_PARAGRAPHS}</div></div>
        <div class="col-md-4"><div class="card"><h4>About</h4><p class="card-text">{{other}}</p></div></div></div></div>
        <footer class="py-5 text-center">{LINKS}</footer>""",
    "public service": f"""<div class="gov-cookie-banner" role="region"><p>{{other}}</p></div>
        <header class="gov-header">{LINKS}</header><div class="gov-width-container">
        <div class="gov-breadcrumbs">{LINKS}</div><main class="gov-main-wrapper" id="content">
        <h1 class="gov-heading-xl">{{title}}</h1><div class="gov-speak">{TWO_PARAGRAPHS}</div></main>
        <div class="gov-feedback"><h2>Is this page useful?</h2><button>Yes</button></div></div>""",
    "regions and fields": f"""<body class="path-node page-node-type-article"><div class="region region-header">{LINKS}
        </div><div class="region region-content"><h1 class="page-title">{{title}}</h1>
        <article class="node node--promoted node--view-mode-full"><div class="field field--name-body">{TWO_PARAGRAPHS}</div>
        </article></div><div class="region region-sidebar-first"><div class="block"><p>{{other}}</p></div></div>""",
    "newsletter": f"""<div id="entry"><div class="main-menu">{LINKS}</div><div class="single-post-container">
        <article class="typography newsletter-post post"><h1 class="post-title">{{title}}</h1>
        <div class="body markup"><p>{{a}}</p><div class="subscription-widget-wrap"><p>{{other}}</p>
        <form><button>Subscribe</button></form></div><p>{{b}}</p></div></article></div></div>""",
    "custom elements": f"""<app-root><app-header><nav>{LINKS}</nav></app-header><main><app-story><h1>{{title}}</h1>
        <rich-text>{TWO_PARAGRAPHS}</rich-text></app-story></main><app-consent><p>{{other}}</p></app-consent>
        <app-footer>{LINKS}</app-footer></app-root>""",
    "roles only": f"""<div role="banner">{LINKS}</div><div role="main"><h1>{{title}}</h1>{TWO_PARAGRAPHS}</div>
        <div role="complementary"><p>{{other}}</p></div><div role="contentinfo">Made in 2025</div>""",
    "recipe": f"""<header>{LINKS}</header><main><article class="recipe"><h1>{{title}}</h1>
        <ul class="ingredients"><li>{{a}}</li></ul><div class="ad-slot ad-slot--inline">Advertisement</div>
        <ol class="steps"><li>{{b}}</li></ol></article><section class="reviews"><div class="review">
        <p>{{other}}</p></div><div class="review"><p>{{other}}</p></div></section></main>""",
    "hosted blog": f"""<div class="header-outer">{LINKS}</div><div class="main-outer"><div class="widget Blog">
        <div class="post hentry"><h3 class="post-title entry-title">{{title}}</h3><div class="post-body entry-content">
        {{a}}<br><br>{{b}}</div><div class="post-footer">Posted at noon</div></div><div class="comments">
        <dl><dd class="comment-body">{{other}}</dd></dl></div></div></div><div class="foot section">{LINKS}</div>""",
}

THEME_LAYOUTS = {
    "page builder": f"""<div class="builder-location-header">{LINKS}</div><main><section class="builder-section">
        <div class="builder-widget-wrap"><div class="builder-widget builder-widget-heading"><h1>{{title}}</h1></div>
        <div class="builder-widget builder-widget-post-content">{TWO_PARAGRAPHS}</div></div></section></main>
        <div class="builder-location-footer"><p>{{other}}</p></div>""",
    "static site": f"""<header class="site-header"><div class="wrapper">{LINKS}</div></header>
        <main class="page-content"><div class="wrapper"><article class="post h-entry"><header class="post-header">
        <h1 class="post-title p-name">{{title}}</h1><p class="post-meta"><time>3 May</time></p></header>
        <div class="post-content e-content">{TWO_PARAGRAPHS}</div></article></div></main>
        <footer class="site-footer h-card"><div class="footer-col"><p>{{other}}</p></div></footer>""",
    "journal": f"""<div class="journal-banner">{LINKS}</div><div id="article-container"><h1 class="c-title">{{title}}
        </h1><section class="abstract"><p>{{a}}</p></section><section id="sec1" class="article-section"><p>{{b}}</p>
        </section></div><aside class="metrics"><h2>Cited by</h2><p>{{other}}</p></aside>""",
    "help centre": f"""<header class="header">{LINKS}</header><main role="main"><div class="article-container">
        <aside class="article-sidebar"><h3>In this section</h3>{LINKS}</aside><article class="article">
        <h1 class="article-title">{{title}}</h1><section class="article-info"><div class="article-body">{TWO_PARAGRAPHS}</div>
        </section><footer><div class="article-votes">Was this helpful?</div></footer></article></div></main>""",
    "portal": f"""<div class="header container-header">{LINKS}</div><div class="site-grid">
        <div class="container-component"><div class="com-content-article item-page"><div class="page-header">
        <h1>{{title}}</h1></div><div class="com-content-article__body">{TWO_PARAGRAPHS}</div></div></div>
        <div class="container-sidebar-right"><div class="moduletable"><p>{{other}}</p></div></div></div>""",
    "shop blog": f"""<div class="announcement-bar"><p>Free delivery this week</p></div><sticky-header>{LINKS}
        </sticky-header><main id="MainContent" class="content-for-layout"><article class="article-template">
        <h1>{{title}}</h1><div class="article-template__content rte">{TWO_PARAGRAPHS}</div></article></main>
        <cart-drawer><h2>Your cart</h2><p>{{other}}</p></cart-drawer>""",
    "plain home page": f"""<body bgcolor="white"><p>{LINKS}</p><hr><h1>{{title}}</h1>{TWO_PARAGRAPHS}<hr>
        <address><a href="/me">The webmaster</a></address></body>""",
    "handbook": f"""<nav class="md-tabs">{LINKS}</nav><main class="md-main"><div class="md-sidebar md-sidebar--primary">
        {LINKS}</div><div class="md-content"><article class="md-content__inner md-typeset"><h1 id="use">{{title}}</h1>
        <p>{{a}}</p><div class="admonition warning"><p>{{b}}</p></div></article></div></main>
        <div class="md-dialog"><p>{{other}}</p></div>""",
}

# Written after the training layouts were frozen. Tuning those to fit this holdout set would bias the evaluation.
HELD_OUT_LAYOUTS = {
    "magazine": f"""<div class="gh-viewport"><header id="gh-head">{LINKS}</header><main class="gh-main">
        <article class="gh-article post"><header class="gh-article-header"><h1>{{title}}</h1></header>
        <section class="gh-content gh-canvas">{TWO_PARAGRAPHS}</section></article></main><section class="gh-cta">
        <h2>Join us</h2><p>{{other}}</p></section><footer class="gh-foot">{LINKS}</footer></div>""",
    "university": f"""<div id="utility">{LINKS}</div><div id="wrapper"><div id="leftnav"><ul><li><a href="/x">Staff</a>
        <li><a href="/y">Courses</a></ul></div><div id="maincontent"><h1>{{title}}</h1>{TWO_PARAGRAPHS}</div></div>
        <div id="pagefooter"><p>{{other}}</p></div>""",
    "press release": f"""<header>{LINKS}</header><main><div class="release"><h1>{{title}}</h1>
        <div class="release-body"><div class="row"><div class="col-lg-10">{TWO_PARAGRAPHS}</div></div></div></div>
        <section class="related-releases"><h2>More</h2><p>{{other}}</p></section></main>""",
    "block editor": f"""<div class="wp-site-blocks"><header class="wp-block-template-part">{LINKS}</header>
        <main class="wp-block-group is-layout-flow"><h1 class="wp-block-post-title">{{title}}</h1>
        <div class="wp-block-post-content">{TWO_PARAGRAPHS}</div><div class="wp-block-comments"><ol><li><p>{{other}}</p></ol>
        </div></main><footer class="wp-block-template-part"><p>Made with care</p></footer></div>""",
    "code host": f"""<div class="AppHeader">{LINKS}</div><div class="Layout"><div class="Layout-main"><div id="readme">
        <article class="markdown-body"><h1>{{title}}</h1><p>{{a}}</p><blockquote><p>{{b}}</p></blockquote></article>
        </div></div><div class="Layout-sidebar"><h2>About</h2><p class="f4 my-3">{{other}}</p></div></div>""",
    "travel guide": f"""<nav>{LINKS}</nav><main><article><h1>{{title}}</h1>{TWO_PARAGRAPHS}</article><div class="ratings">
        <div class="rating"><p>{{other}}</p></div><div class="rating"><p>{{other}}</p></div></div></main>""",
    "mobile page": f"""<amp-sidebar id="drawer">{LINKS}</amp-sidebar><header class="amp-bar">Daily News</header>
        <article class="amp-story"><h1>{{title}}</h1><p>{{a}}</p><amp-ad class="ad"><div>Loading</div></amp-ad>
        <p>{{b}}</p></article><footer>{LINKS}</footer>""",
    "site builder": f"""<div id="SITE_CONTAINER"><header id="SITE_HEADER">{LINKS}</header><main id="PAGES_CONTAINER">
        <div id="comp-k1"><h1 class="font_0">{{title}}</h1></div><div id="comp-k2" class="rich-text">
        <p class="font_8">{{a}}</p><p class="font_8">{{b}}</p></div></main>
        <footer id="SITE_FOOTER"><p class="font_9">{{other}}</p></footer></div>""",
}

"""A labelled table of made-up web addresses, from which the web filter learns.

Topics and page kinds of unwanted sites (gambling, pills, adult content,
piracy, fraud, advertising and tracking) stand against those of wanted ones.
They occur in hosts under plain paths, and in paths under neutral hosts, so a
classifier learns both parts.  What surrounds them is the same for both verdicts.
Most sites bear the name of a person, place or firm that tells nothing; such
names are allowed, so an address is blocked for what it says only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TOPICS = {
    "block": """casino poker roulette blackjack jackpot slots slot-machine betting bookmaker sportsbook gambling bingo lottery
        viagra cialis pharmacy-discount no-prescription painkillers diet-pills weight-loss steroids porn xxx sex adult nude escorts
        camgirls webcam-sex live-cams sex-chat sexshop striptease erotic hookup warez keygen cracked-software torrents pirated malware spyware phishing payday-loans quick-cash
        get-rich-quick crypto-doubler replica-watches fake-designer prizes giveaway sweepstakes winner free-gift adserver ads
        advertising popunder popups banners clickbait tracking tracker affiliate spam bulk-email buy-followers backlinks""",
    "allow": """newspaper news weather library university college school science physics chemistry biology mathematics history
        geography museum gallery theatre music orchestra literature poetry books dictionary encyclopedia language education
        teaching research journal medicine hospital health-advice nutrition cooking recipes baking garden plants wildlife
        astronomy engineering architecture software-manual programming database electronics railway aviation travel hiking cycling
        football chess photography painting crafts woodwork parliament government council community charity economy""",
}
PAGES = {
    "block": "free-spins claim-bonus order-now click redirect pixel.gif banner.js popup.html track aff-link verify-account unlock-prize hot-videos crack.zip cheap-offer",
    "allow": "article.html chapter tutorial lecture-notes timetable opening-hours report.pdf interview review glossary guide exhibition minutes contact biography",
}
NAMES = """adams andersson baker bauer becker bennett bernard bianchi brooks campbell carter castillo clarke cooper costa dubois
    duarte edwards eriksen evans fernandez ferrari fischer fletcher fontaine foster garcia gardner gonzalez graham griffin hansen
    harrison hoffmann hughes ibrahim ivanov jansen jenkins johansson johnson keller kelly kowalski kumar lambert larsen laurent
    lefebvre lindberg lopez marchetti marshall martinez mehta meyer mitchell moreau morgan mueller murphy nakamura nguyen nielsen
    novak okafor oliveira olsen owens patel pereira peterson petrov phillips ramirez reynolds ricci richter roberts robinson
    rossi russell sanchez santos schneider schultz silva simmons smith stewart sullivan suzuki takahashi taylor thompson turner
    vandenberg vasquez wagner walker watanabe weber williams wilson winkler wright yamamoto zhang zimmermann
    aberdeen amsterdam antwerp barcelona bergen birmingham bologna bordeaux boston bremen bristol bruges budapest cambridge
    chester chicago cologne copenhagen cordoba denver dresden dublin edinburgh florence geneva ghent glasgow gothenburg granada
    grenoble hamburg hannover helsinki innsbruck krakow lausanne leeds leipzig lisbon liverpool london lucerne lyon madrid
    malaga manchester marseille melbourne milan montreal munich nantes naples nottingham oslo oxford palermo paris porto prague
    rotterdam salamanca salzburg seattle seville stockholm strasbourg stuttgart sydney toronto toulouse turin utrecht valencia
    venice verona vienna warsaw wellington york zurich"""
HOSTS = ["{}.com", "www.{}-online.net", "my{}.org", "{}24.info"]
PLAIN_PATHS = ["", "/", "/index.html", "/en/page/3"]
NEUTRAL_HOSTS = ["www.northfield.com", "maplehill.net", "home.silverbrook.org", "oakridge.info"]
PATHS = ["/{}/12", "/en/{}.html", "/pages/2021/{}/"]


def labelled_addresses(spark: SparkSession) -> DataFrame:
    """The table: url and verdict, ``block`` or ``allow``."""
    rows = [(f"https://{host.format(n)}{path}", "allow") for n in NAMES.split() for host, path in zip(HOSTS, PLAIN_PATHS)]
    for verdict, topics in TOPICS.items():
        rows += [(f"https://{host.format(t)}{path}", verdict) for t in topics.split() for host in HOSTS for path in PLAIN_PATHS]
        named = [*topics.split(), *PAGES[verdict].split()]
        rows += [(f"https://{host}{path.format(t)}", verdict) for t in named for host in NEUTRAL_HOSTS for path in PATHS]
    return spark.createDataFrame(rows, "url string, verdict string")

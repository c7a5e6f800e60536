"""Date vocabulary for Portuguese, English, Spanish, French, German, Italian, Dutch and Russian.

Words are lowercase with accents removed. Chinese and Japanese dates are handled by ``PHRASE_REPLACEMENTS``.
"""

_MONTHS = (
    "janeiro january enero janvier januar gennaio januari января январь jan ene janv gen",
    "fevereiro february febrero fevrier februar febbraio februari февраля февраль fev feb fevr",
    "marco march marzo mars marz maart марта март mar mrt",
    "abril april avril aprile апреля апрель abr apr avr",
    "maio may mayo mai maggio mei мая май mag",
    "junho june junio juin juni giugno июня июнь jun giu",
    "julho july julio juillet juli luglio июля июль jul juil lug",
    "agosto august aout augustus августа август aug",
    "setembro september septiembre septembre settembre сентября сентябрь set sep",
    "outubro october octubre octobre oktober ottobre октября октябрь out oct okt ott",
    "novembro november noviembre novembre ноября ноябрь nov",
    "dezembro december diciembre decembre dezember dicembre декабря декабрь dec dic",
)

_WEEKDAYS = (
    "segunda monday lunes lundi montag lunedi maandag понедельник seg mon",
    "terca tuesday martes mardi dienstag martedi dinsdag вторник ter tue",
    "quarta wednesday miercoles mercredi mittwoch mercoledi woensdag среда qua wed",
    "quinta thursday jueves jeudi donnerstag giovedi donderdag четверг qui thu",
    "sexta friday viernes vendredi freitag venerdi vrijdag пятница sex fri",
    "sabado saturday samedi samstag sabato zaterdag суббота sab sat",
    "domingo sunday dimanche sonntag domenica zondag воскресенье dom sun",
)

# Indexed from 0, which covers words like "this" ("this week" is an offset of 0 weeks).
_NUMBERS = (
    "este esta neste nesta this ce cette diese diesen questo questa deze",
    "um uma one un una uno une ein eine einem einer een один одну primeiro",
    "dois duas two dos deux zwei due twee два две",
    "tres three trois drei tre drie три",
    "quatro four cuatro quatre vier quattro четыре",
    "cinco five cinq funf cinque vijf пять",
    "seis six sechs sei zes шесть",
    "sete seven siete sieben sette zeven семь",
    "oito eight ocho huit acht otto восемь",
    "nove nine nueve neuf neun negen девять",
    "ten diez dix zehn dieci tien десять",
    "onze eleven once elf undici",
    "doze twelve doce douze zwolf dodici twaalf",
    "treze thirteen trece treize dreizehn tredici dertien",
    "catorze quatorze fourteen catorce vierzehn quattordici veertien",
    "quinze fifteen quince funfzehn quindici vijftien",
    "dezesseis sixteen dieciseis seize sechzehn sedici zestien",
    "dezessete seventeen diecisiete siebzehn diciassette zeventien",
    "dezoito eighteen dieciocho achtzehn diciotto achttien",
    "dezenove nineteen diecinueve neunzehn diciannove negentien",
)

# Multiples of ten, starting at twenty.
_TENS = (
    "vinte twenty veinte vingt zwanzig venti twintig двадцать",
    "trinta thirty treinta trente dreißig trenta dertig тридцать",
    "quarenta forty cuarenta quarante vierzig quaranta veertig сорок",
    "cinquenta fifty cincuenta cinquante funfzig cinquanta vijftig",
    "sessenta sixty sesenta soixante sechzig sessanta zestig",
    "setenta seventy siebzig settanta zeventig",
    "oitenta eighty ochenta achtzig ottanta tachtig",
    "noventa ninety neunzig novanta negentig",
)

_OTHER_SPELLINGS = {
    "SECOND": "segundo segundos second seconds seconde secondes sekunde sekunden secondo secondi seconden sec secs",
    "MINUTE": "minuto minutos minute minutes minuten minuti minuut минуту минуты минут min mins",
    "HOUR": "hora horas hour hours heure heures stunde stunden ora ore uur час часа часов h hr hrs",
    "DAY": "dia dias day days jour jours tag tage tagen giorno giorni dag dagen день дня дней d",
    "WEEK": "semana semanas week weeks semaine semaines woche wochen settimana settimane weken неделю недели недель w",
    "MONTH": "mes meses month months mois monat monate monaten mese mesi maand maanden месяц месяца месяцев mo",
    "YEAR": "ano anos year years an ans annee annees jahr jahre jahren anno anni jaar год года лет yr yrs",
    "0 SECOND": "agora now ahora maintenant jetzt adesso nu сейчас",
    "0 DAY": "hoje today hoy aujourd heute oggi vandaag сегодня 今日 今天",
    "1 DAY": "ontem yesterday ayer hier gestern ieri gisteren вчера 昨日 昨天",
    "2 DAY": "anteontem anteayer vorgestern eergisteren позавчера 一昨日 前天",
    "1 DAY AHEAD": "amanha tomorrow demain domani завтра 明日 明天",
    "LAST": (
        "passado passada ultimo ultima last pasado pasada dernier derniere letzte letzten letztes scorso scorsa "
        "vorige vorig"
    ),
    "AHEAD": "daqui dentro proximo proxima next in dans prochain prochaine nachste nachsten fra tra prossimo prossima",
    "EARLY": "inicio comeco early principios debut anfang inizio",
    "MIDDLE": "meados mid mediados mi mitte meta",
    "LATE": "fim final fins late end finales fin ende fine",
    # Ambiguous words, resolved from the adjacent tokens.
    "AGO": "ago",
    "DEZ": "dez",
    "SEPT": "sept",
    # Stop words, which do not affect the parsed date.
    "": (
        "ha faz atras de do da em no na o a as e feira pouco cerca publicado atualizado º "
        "the of on at and about just posted published updated st nd rd th t "
        "hace el la las del y il le l et er hui vor am und den uhr fa alle di lo geleden op om назад в г"
    ),
}

_SPELLINGS = {
    **_OTHER_SPELLINGS,
    **{f"M{number}": words for number, words in enumerate(_MONTHS, start=1)},
    **{f"W{number}": words for number, words in enumerate(_WEEKDAYS)},
    **{f"T{number}": words for number, words in enumerate(_TENS, start=2)},
    **{str(number): words for number, words in enumerate(_NUMBERS)},
}

# Canonical token for each word: M1-M12 for months, W0-W6 for weekdays, T2-T9 for tens, a number, or a keyword.
WORD_TO_TOKEN = {
    word: token for token, words in _SPELLINGS.items() for word in words.split()
}

# Regex replacements for phrases that would be parsed incorrectly word by word.
PHRASE_REPLACEMENTS = {
    r"\ban? (?=second|minute|hour|day|week|month|year)": "1 ",
    r"(?<=\d)y\b": " year",
    r"day before yesterday|avant-hier|altro ?ieri|antes de ontem": "anteontem",
    r"\bque vem\b": "next",
    r"\bem (?=\S+ (?:minuto|hora|dia|semana|mes|ano))": "next ",
    r"\bmeia hora|half 1 hour": "30 min",
    r"\bas (\d{1,2})h\b": "$1:00",
    r"\bum (?=\d{1,2}:)": "",
    r"\bmeio-dia|\bnoon\b": "12:00",
    r"(?<![\d:])(\d{1,2}) ?([ap]m)\b": "$1:00$2",
    r"\bbrt\b": "-03:00",
    "分钟?前": " min",
    "(?:時間|小时)前": " hour",
    "[日天]前": " day",
    "(?:週間|周)前": " week",
    "[かヶ个]月前": " month",
    "年前": " year",
    r"(\d{4})年(\d{1,2})月(\d{1,2})日": "$1-$2-$3 ",
}

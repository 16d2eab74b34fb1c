"""Seed word lists for the standard PII tagger's lexicon. Larger gazetteers can be supplied instead."""

# Common given names from many countries.
GIVEN_NAMES = """
Aaron Adam Ahmed Aisha Alan Albert Alex Alexander Ali Alice Amanda Amy Ana Andrea Andrew Angela Ann Anna Anne Anthony
Antonio Arjun Arthur Ashley Barbara Ben Benjamin Betty Bill Bob Brian Bruce Carl Carlos Carmen Carol Catherine Charles
Charlotte Chloe Chris Christine Christopher Claire Daniel David Deborah Dennis Diana Diego Dmitri Donald Dorothy Edward
Elena Elizabeth Emily Emma Eric Ethan Eva Fatima Fiona Francesca Frank Gabriel Gary George Giovanni Grace Greg Hannah
Hans Harry Hassan Heather Helen Henry Hiroshi Ian Ibrahim Ingrid Isaac Isabel Ivan Jack Jacob James Jane Janet Jason
Javier Jean Jeff Jennifer Jessica Jim Joan Joe John Jonathan Jorge José Joseph Joshua Juan Julia Julie Karen Karl Kate
Katherine Kenji Kenneth Kevin Kwame Larry Lars Laura Lauren Leila Leo Liam Linda Lisa Louis Luca Lucas Lucy Luis Marco
Marcus Margaret Maria Marie Mark Martha Martin Mary Matthew Maya Megan Mei Melissa Michael Michelle Miguel Mike Mohammed
Nadia Nancy Natalie Nathan Neil Nicholas Nicole Nina Noah Olga Oliver Olivia Omar Pablo Patricia Patrick Paul Pedro
Peter Philip Pierre Priya Rachel Rahul Raj Rebecca Richard Robert Roger Ronald Rosa Ruth Ryan Sam Samantha Samuel Sandra
Sara Sarah Scott Sean Sharon Simon Sofia Sophie Stephanie Stephen Steve Steven Susan Thomas Tim Timothy Tom Tony Victor
Victoria Vladimir Walter Wei William Yuki Yusuf Zoe
""".split()

# Common family names from many countries.
FAMILY_NAMES = """
Adams Allen Alvarez Anderson Bailey Baker Becker Bell Bennett Bianchi Brooks Brown Campbell Carter Castillo Chang Chen
Choi Clark Cohen Collins Cook Cooper Costa Cruz Davies Davis Diaz Doe Dubois Edwards Evans Fernandez Fischer Fisher
Flores Foster Garcia Gomez Gonzalez Gray Green Gupta Hall Hansen Harris Hernandez Hill Hoffmann Howard Huang Hughes
Hussain Ivanov Jackson Jensen Johansson Johnson Jones Kelly Khan Kim King Kowalski Kumar Larsen Lee Lewis Li Liu Lopez
Martinez McCarthy McDonald Mendoza Mensah Meyer Miller Mitchell Moore Morales Moreau Morgan Morris Müller Murphy Myers
Nakamura Nelson Nguyen Novak O'Connor O'Neill Ortiz Parker Patel Perez Peterson Petrov Phillips Rahman Ramirez Reed
Reyes Richardson Rivera Roberts Robinson Rodriguez Rogers Ross Rossi Russo Sanchez Sanders Santos Sato Schmidt Schneider
Shah Sharma Silva Singh Smith Stewart Sullivan Suzuki Tanaka Taylor Thompson Torres Tran Turner Wagner Walker Wang Ward
Watson Weber White Williams Wilson Wong Wood Wright Wu Yamamoto Yang Yilmaz Young Zhang
""".split()

# Countries, regions, cities, demonyms and languages.
PLACES = """
Africa, America, Amsterdam, Argentina, Asia, Atlantic, Australia, Beijing, Berlin, Boston, Brazil, Britain,
Buenos Aires, Cairo, California, Cambridge, Canada, Chicago, China, Egypt, El Salvador, England, Europe, Florida,
France, Germany, Greece, Hong Kong, India, Indonesia, Iran, Ireland, Israel, Italy, Japan, Kenya, Kuala Lumpur,
Las Vegas, London, Los Angeles, Madrid, Mexico, Monte Carlo, Moscow, New Delhi, New Jersey, New Orleans, New York,
New Zealand, Nigeria, North Carolina, Norway, Oxford, Pacific, Pakistan, Paris, Poland, Portugal, Puerto Rico,
Rio de Janeiro, Rome, Russia, San Francisco, Santa Fe, São Paulo, Saudi Arabia, Scotland, Seattle, Sierra Leone,
South Korea, Spain, Sri Lanka, Sweden, Switzerland, Sydney, Tel Aviv, Texas, Tokyo, Toronto, Turkey, Ukraine,
United Kingdom, United States, Vienna, African, American, Arabic, Asian, British, Chinese, Dutch, English, European,
French, German, Greek, Indian, Italian, Japanese, Latin, Roman, Russian, Spanish
""".replace("\n", " ").strip().split(", ")

# Nouns that end the name of an organization, location or other non-person entity.
ENTITY_NOUNS = """
Academy Act Agency Airlines Airport Association Avenue Award Bank Bay Beach Bridge Building Castle Center Centre Church
City Club College Commission Committee Company Corp Corporation Council County Court Cup Department Empire Festival
Foundation Gallery Garden Group Hospital Hotel House Inc Industries Institute Island Islands Journal Labs Lake League
Library Ltd Ministry Motors Mount Mountain Museum Ocean Office Palace Party Press Prize Republic River Road School Sea
Society Square Station Street Studio Systems Technologies Theatre Times Tower Union University Valley War
""".split()

CALENDAR_WORDS = """
January February March April May June July August September October November December Jan Feb Mar Apr Jun Jul Aug Sep
Oct Nov Dec Monday Tuesday Wednesday Thursday Friday Saturday Sunday Mon Tue Wed Thu Fri Sat Sun Christmas Easter
""".split()

# Abbreviated honorifics that take a period, and unabbreviated titles that precede a name.
SHORT_TITLES = "Mr Mrs Ms Dr Prof Sen Gov Sgt".split()
TITLES = """
Miss Sir Dame Lady Lord Herr Frau Madame Monsieur Señor Señora Professor Doctor President Senator Governor Mayor
Minister Chancellor Judge Officer Detective Inspector Captain Sergeant Coach Nurse Aunt Uncle
""".split()

ROLES = """
actor assistant attorney author boss brother chairman client colleague cousin customer daughter director editor
engineer father founder friend husband journalist landlord lawyer manager mother neighbour partner patient researcher
singer sister son spokesman spokeswoman student supervisor teacher tenant wife witness writer
""".split()

# Verbs that typically take a person as their subject (PERSON_VERBS) or object (INTERACTION_VERBS).
PERSON_VERBS = """
said says told asked wrote writes spoke replied explained argued agreed admitted announced believes thinks thought
smiled laughed died lives lived works worked joined resigned retired bought paid won taught founded signed gave took
""".split()
INTERACTION_VERBS = "met meet married thanked thank hired interviewed invited phoned emailed contacted ask tell".split()

FUNCTION_WORDS = """
a an and as but by for from if is it not of on or that this was were with are be has had have he she they we you his
her their our my its when while after before then yesterday today tomorrow however although because please
""".split()

# Everyday words that are underrepresented in technical writing.
EVERYDAY_WORDS = """
art autumn baby beautiful bird blue business cake central chicken chocolate climate coffee culture dance digital dinner
dog dragon dream east eastern economic education electric energy federal film finance fire food football forest fresh
golden grand happy health hello holiday holy horse industrial international journey kitchen law love marketing medical
moon morning movie music national night north northern olympic peace police political premier prime queen rain recipe
royal sales science silver social solar southern sports spring summer supreme sweet travel vice visual water weather
wedding welcome west western wild wine winter women world
""".split()

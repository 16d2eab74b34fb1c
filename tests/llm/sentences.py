"""Handwritten test sentences. The content is fictional, and person names are annotated with square brackets."""

SENTENCES_WITH_NAMES = """
[John Smith] met [Angela Merkel] in Berlin.
We were examined by Dr. [O'Brien] last week.
Yesterday [Priya Raman] signed the lease for the flat.
The prize went to [Toni Castellano], who could not attend.
Send the invoice to [Gerald Whitcombe] before Friday.
[Mary-Jane Holloway] has been promoted to head of sales.
A statement from [Ngozi Adeyemi] is expected soon.
I had lunch with [Tomasz Wisniewski] and [Sarah Lindqvist].
Professor [Hargreaves] teaches the evening class.
The car belongs to [Kevin McAllister].
Our accountant, [Beatrice Fontaine], found the mistake.
[Ludwig van Beethoven] wrote nine symphonies.
Call [Samuel Stone] if the boiler fails again.
The report was prepared by [Hye-jin Kwon] of the finance team.
"We are delighted," said [Rupert Ashworth].
[George W. Pemberton] opened the meeting at nine.
Mrs. [Delacroix] lives next door.
After the match, [Lionel Ferreira] thanked the fans.
Police arrested [Darnell Jackson] on Tuesday.
My sister [Olivia] moved to Canada.
The photo shows [Akira Watanabe] at his desk.
Ask [Emily Thornton] about the keys.
[Zainab Qureshi] will lead the project from March.
It was [Peter Novak]'s idea.
The letter was addressed to [Margaret Ellison] in Leeds.
[Nikolai Sokolov] is a cellist.
Senator [Whitfield] voted against the bill.
The team thanks [Lucia Benedetti] for her help.
When [David Okonkwo] arrived, the shop was closed.
The novel by [Ursula Brandt] sold well.
Dear [Fernando], your parcel is on its way.
[Chen Wei] and [Anna Kowalczyk] share an office.
The patient, [Harold Finch], was discharged on Monday.
Nobody had heard from [Siobhan Gallagher] since June.
[Michael Brown] scored twice.
The contract names [Yolanda Esposito] as the buyer.
The keynote was given by [Helena Marchetti] on the second day.
[Oscar Lindgren] missed the last bus home.
We spoke to [Amara Nwosu] about the delay.
Please forward this to [Daniel Fitzgerald].
The house was sold to [Irene Papadopoulos] last spring.
Mr. [Abernathy] refused to comment.
[Rajesh Venkataraman] runs a bakery in Leeds.
A letter from [Colette Girard] arrived this morning.
The coach praised [Marcus Oyelaran] for his patience.
[Jessica Tran] and [Bartholomew Pike] were married in May.
Her lawyer, [Desmond Achterberg], filed the appeal.
According to [Mehmet Kaya], prices will fall.
The painting is attributed to [Frida Halvorsen].
[Thomas Whitaker] has left the company.
Tickets can be collected from [Nora Galvin] at the desk.
The study, led by [Xiaoming Zhou], took four years.
I sat next to [Patrick Dunleavy] on the flight.
Judge [Kessler] dismissed the claim.
[Valentina Rojas] won the final in straight sets.
The keys were handed to [Edwin Mbeki].
""".strip().split("\n")

SENTENCES_WITHOUT_NAMES = """
The Supreme Court will hear the case in October.
We flew from Los Angeles to New York on Monday.
Install Visual Studio Code and open the Command Palette.
A TypeError is raised if the value is None or True.
The World Health Organization published new guidance.
Chapter Three: Getting Started With Gardening
She studied at Stanford University and works for General Motors.
The Eiffel Tower is closed for repairs.
Terms And Conditions Apply
Microsoft Windows and Linux are both supported.
The train stops at Victoria Station.
Breakfast is served until ten. Lunch begins at noon.
Dear Customer, your order has shipped.
The value of pi is about 3.141592653589793.
""".strip().split("\n")

SELECT issn_l, issns, title, publisher, api_raw_crossref, api_raw_issn FROM journals

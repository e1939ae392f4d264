list_filter(
    list_distinct(list_transform(string_split(translate(@, '[]''', ''), ','), lambda g: trim(g, ' '))),
    lambda g: g NOT IN ('', '-', 'N/A', 'NaN'))

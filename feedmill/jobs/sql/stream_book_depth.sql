{{closing_levels}}

{{socket_lines}}

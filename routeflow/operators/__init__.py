"""DataFrame operators over route lines, routes, links and stores."""

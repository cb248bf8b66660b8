from pitchwire.cli import main

main()

from tillwright.cli import main

main()
